SELECT seller_id,
       count(*) AS updated_orders,
       count(*) FILTER (order_status = 'canceled') AS canceled_orders,
       sum(if(order_status = 'canceled', seller_revenue, 0))::DECIMAL(18, 2) AS canceled_value
FROM merge_order_updates
JOIN seller_subtotals USING (order_id)
WHERE last_update_id IS NOT NULL
GROUP BY ALL
