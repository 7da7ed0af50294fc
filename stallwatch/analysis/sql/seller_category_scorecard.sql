SELECT * EXCLUDE (risk_tier),
       CASE
           WHEN delivered_orders < 10 THEN 'WATCH'
           WHEN avg_review_score < if(late_delivery_rate > 0.30, 3.5, 3.0) THEN 'HIGH'
           ELSE if(avg_review_score < 3.8 OR late_delivery_rate > 0.10, 'MEDIUM', 'LOW')
       END AS category_tier,
       risk_tier,
       (100 * total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY category_en), 0))
           ::DECIMAL(28, 12)::DECIMAL(5, 2) AS pct_of_category_revenue
FROM (
    SELECT product_category_en AS category_en, seller_id, risk_tier,
           count(*) AS delivered_orders,
           (count(*) FILTER (is_late) / count(*))::DECIMAL(28, 12)::DECIMAL(5, 4) AS late_delivery_rate,
           avg(avg_review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS avg_review_score,
           sum(total_revenue)::DECIMAL(18, 2) AS total_revenue
    FROM tiered_facts
    GROUP BY ALL)
