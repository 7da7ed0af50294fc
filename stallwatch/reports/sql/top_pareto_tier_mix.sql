SELECT risk_tier, count(*) AS sellers, sum(total_revenue)::DECIMAL(18, 2) AS total_revenue
FROM mart_seller_risk
JOIN seller_revenue_rank USING (seller_id)
WHERE cumulative_seller_pct <= 20
GROUP BY ALL
