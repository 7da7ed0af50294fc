SELECT table_name, row_count, string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names
FROM (
    SELECT 'market_orders' AS table_name, count(*) AS row_count FROM market_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
    UNION ALL SELECT 'order_payments', count(*) FROM order_payments
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'sellers', count(*) FROM sellers
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'product_category_translation', count(*) FROM product_category_translation)
JOIN information_schema.columns USING (table_name)
GROUP BY table_name, row_count
