SELECT ifnull(sum(total_revenue), 0)::DECIMAL(18, 2) AS gmv,
       avg(avg_review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS avg_review_score,
       avg(100 * (NOT is_late)::INTEGER)::DECIMAL(28, 12)::DECIMAL(5, 2) AS on_time_pct,
       (SELECT count(*) FROM mart_seller_risk) AS sellers,
       (SELECT count(revenue_at_risk) FROM mart_seller_risk) AS high_risk_sellers,
       (SELECT ifnull(sum(revenue_at_risk), 0) FROM mart_seller_risk)::DECIMAL(18, 2) AS value_at_risk,
       (100 * (SELECT ifnull(sum(revenue_at_risk), 0) FROM mart_seller_risk) / nullif(sum(total_revenue), 0))
           ::DECIMAL(28, 12)::DECIMAL(5, 2) AS value_at_risk_pct
FROM int_order_facts
