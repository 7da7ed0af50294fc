SELECT date_trunc('week', order_delivered_customer_date)::DATE AS week_start,
       customer_state,
       count(*) AS delivered_orders,
       count(*) FILTER (is_late) AS late_orders,
       (late_orders / delivered_orders)::DECIMAL(28, 12)::DECIMAL(5, 4) AS late_delivery_rate,
       delivered_orders >= 10 AND late_delivery_rate > 0.10 AS flagged
FROM stg_orders
JOIN delivery_metrics USING (order_id)
LEFT JOIN customers USING (customer_id)
GROUP BY week_start, customer_state
