SELECT column_name,
       counts[1] AS total_rows,
       counts[1] - counts[2] AS null_count,
       (100 * null_count / nullif(total_rows, 0))::DECIMAL(28, 12)::DECIMAL(5, 2) AS null_pct
FROM (VALUES
    ('orders — order_delivered_customer_date',
     (SELECT [count(*), count(order_delivered_customer_date)] FROM market_orders)),
    ('orders — order_approved_at', (SELECT [count(*), count(order_approved_at)] FROM market_orders)),
    ('products — product_category_name', (SELECT [count(*), count(product_category_name)] FROM products))
) AS audited (column_name, counts)
