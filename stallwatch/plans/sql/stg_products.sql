SELECT product_id,
       coalesce(
           (SELECT product_category_name_english
            FROM product_category_translation AS entry
            WHERE entry.product_category_name = products.product_category_name),
           product_category_name,
           'Unknown') AS product_category_en
FROM products
