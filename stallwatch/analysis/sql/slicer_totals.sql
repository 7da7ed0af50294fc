SELECT grouping(order_year_month) = 1 AS all_months,
       grouping(product_category_en) = 1 AS all_categories,
       grouping(risk_tier) = 1 AS all_tiers,
       order_year_month, product_category_en AS category_en, risk_tier,
       count(*) AS order_count,
       count(DISTINCT seller_id) AS sellers,
       ifnull(sum(fact.total_revenue), 0)::DECIMAL(18, 2) AS gmv,
       avg(fact.avg_review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS avg_review_score,
       avg(100 * (NOT is_late)::INTEGER)::DECIMAL(28, 12)::DECIMAL(5, 2) AS on_time_pct
FROM int_order_facts AS fact
LEFT JOIN seller_risk_tier USING (seller_id)
GROUP BY CUBE (order_year_month, product_category_en, risk_tier)
HAVING count(*) > 0
