SELECT table_name,
       ifnull(len(keys), 0) AS total_rows,
       ifnull(list_count(keys), 0) AS non_null_pk,
       ifnull(list_unique(keys), 0)::BIGINT AS unique_pk
FROM (VALUES
    ('orders', (SELECT list(order_id) FROM market_orders)),
    ('order_items', (SELECT list(order_id) FROM order_items)),
    ('order_reviews', (SELECT list(order_id) FROM order_reviews)),
    ('order_payments', (SELECT list(order_id) FROM order_payments)),
    ('products', (SELECT list(product_id) FROM products)),
    ('sellers', (SELECT list(seller_id) FROM sellers)),
    ('customers', (SELECT list(customer_id) FROM customers))
) AS audited (table_name, keys)
