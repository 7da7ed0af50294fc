-- Each seller's tier over all its orders up to each month in which it sold, and the tier it had before.
SELECT seller_id, month,
       count(*) AS delivered_orders,
       (count(*) FILTER (is_late) / count(*))::DECIMAL(28, 12)::DECIMAL(5, 4) AS late,
       avg(avg_review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS score,
       CASE
           WHEN delivered_orders < 10 THEN 'WATCH'
           WHEN score < if(late > 0.30, 3.5, 3.0) THEN 'HIGH'
           ELSE if(score < 3.8 OR late > 0.10, 'MEDIUM', 'LOW')
       END AS risk_tier,
       lag(risk_tier) OVER (PARTITION BY seller_id ORDER BY month) AS previous_tier
FROM (SELECT DISTINCT seller_id, order_year_month AS month FROM int_order_facts)
JOIN int_order_facts USING (seller_id)
WHERE order_year_month <= month
GROUP BY seller_id, month
