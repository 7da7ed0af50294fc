SELECT seller_id, count(*) AS all_orders, count(*) FILTER (order_status = 'canceled') AS cancelled_orders
FROM seller_subtotals
JOIN market_orders USING (order_id)
GROUP BY ALL
