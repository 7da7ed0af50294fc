SELECT order_status, resembles, count(*) AS order_count, ifnull(sum(total_revenue), 0)::DECIMAL(18, 2) AS total_revenue
FROM (SELECT *, unnest(['delivered', 'canceled']) AS resembles FROM market_orders)
LEFT JOIN order_revenue USING (order_id)
WHERE order_status <> resembles AND levenshtein(lower(trim(order_status, ' ')), resembles) <= 1
GROUP BY ALL
