SELECT category_en, risk_tier, count(*) AS seller_count, sum(total_revenue)::DECIMAL(18, 2) AS total_revenue
FROM seller_category_revenue
GROUP BY ALL
