SELECT product_category_name,
       count(*) AS products,
       (SELECT min(product_category_name_english)
        FROM product_category_translation AS entry
        WHERE lower(trim(entry.product_category_name, ' ')) = lower(trim(product.product_category_name, ' ')))
           AS suggested_translation
FROM products AS product
LEFT JOIN product_category_translation USING (product_category_name)
WHERE product_category_name IS NOT NULL AND product_category_name_english IS NULL
GROUP BY product_category_name
