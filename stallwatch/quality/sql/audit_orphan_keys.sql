WITH links (child_table, column_name) AS (VALUES
    ('order_items', 'order_id'), ('order_reviews', 'order_id'), ('order_payments', 'order_id'),
    ('order_items', 'product_id'), ('order_items', 'seller_id'), ('market_orders', 'customer_id'),
    ('products', 'product_category_name')
), children (child_table, column_name, id) AS (
    SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL SELECT 'order_reviews', 'order_id', order_id FROM order_reviews
    UNION ALL SELECT 'order_payments', 'order_id', order_id FROM order_payments
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM order_items
    UNION ALL SELECT 'market_orders', 'customer_id', customer_id FROM market_orders
    UNION ALL SELECT 'products', 'product_category_name', product_category_name FROM products
), parents (column_name, id) AS (
    SELECT 'order_id', order_id FROM market_orders
    UNION ALL SELECT 'product_id', product_id FROM products
    UNION ALL SELECT 'seller_id', seller_id FROM sellers
    UNION ALL SELECT 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'product_category_name', product_category_name FROM product_category_translation
), findings AS (
    SELECT *, 'row' AS kind FROM children
    UNION ALL
    SELECT *, 'orphan' FROM children ANTI JOIN parents USING (column_name, id) WHERE id IS NOT NULL
    UNION ALL
    SELECT *, 'unused'
    FROM (SELECT * FROM links JOIN parents USING (column_name))
    ANTI JOIN children USING (child_table, column_name, id)
)
SELECT child_table, column_name,
       count(*) FILTER (kind = 'row') AS total_rows,
       count(*) FILTER (kind = 'row' AND id IS NULL) AS null_rows,
       count(*) FILTER (kind = 'orphan') AS orphan_rows,
       count(DISTINCT id) FILTER (kind = 'orphan') AS orphan_keys,
       count(*) FILTER (kind = 'unused') AS unused_parent_keys
FROM links
LEFT JOIN findings USING (child_table, column_name)
GROUP BY ALL
