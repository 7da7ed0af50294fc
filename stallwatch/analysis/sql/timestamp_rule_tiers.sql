-- Every seller with deliveries, rated as if lateness were judged by timestamp.
SELECT seller.*, late_orders,
       (late_orders / delivered_orders)::DECIMAL(28, 12)::DECIMAL(5, 4) AS timestamp_late_rate,
       CASE
           WHEN risk_tier = 'WATCH' THEN risk_tier
           WHEN avg_review_score < if(timestamp_late_rate > 0.30, 3.5, 3.0) THEN 'HIGH'
           ELSE if(avg_review_score < 3.8 OR timestamp_late_rate > 0.10, 'MEDIUM', 'LOW')
       END AS timestamp_tier
FROM seller_risk_tier AS seller
JOIN (
    SELECT seller_id, count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS late_orders
    FROM timed_facts
    GROUP BY ALL) USING (seller_id)
