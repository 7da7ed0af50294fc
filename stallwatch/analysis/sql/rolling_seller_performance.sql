SELECT *,
       CASE
           WHEN delivered_orders < 10 THEN 'WATCH'
           WHEN avg_review_score < if(late_delivery_rate > 0.30, 3.5, 3.0) THEN 'HIGH'
           ELSE if(avg_review_score < 3.8 OR late_delivery_rate > 0.10, 'MEDIUM', 'LOW')
       END AS window_tier
FROM (
    SELECT seller_id, delivery_date,
           count(*) AS delivered_orders,
           (count(*) FILTER (is_late) / count(*))::DECIMAL(28, 12)::DECIMAL(5, 4) AS late_delivery_rate,
           avg(avg_review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_delivered_customer_date::DATE AS delivery_date FROM timed_facts)
    JOIN timed_facts USING (seller_id)
    WHERE order_delivered_customer_date::DATE BETWEEN delivery_date - 89 AND delivery_date
    GROUP BY ALL)
