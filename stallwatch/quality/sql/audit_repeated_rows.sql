SELECT 'order_items' AS table_name,
       (SELECT count(*) FROM order_items) AS total_rows,
       count(*) AS surplus_rows,
       ifnull(sum(total_item_revenue), 0)::DECIMAL(18, 2) AS surplus_value
FROM (SELECT * FROM stg_order_items EXCEPT ALL SELECT DISTINCT * FROM stg_order_items)
UNION ALL
SELECT 'order_payments', (SELECT count(*) FROM order_payments), count(*), ifnull(sum(payment_value), 0)::DECIMAL(18, 2)
FROM (SELECT * FROM order_payments EXCEPT ALL SELECT DISTINCT * FROM order_payments)
UNION ALL
SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), count(*), 0
FROM (SELECT * FROM order_reviews EXCEPT ALL SELECT DISTINCT * FROM order_reviews)
