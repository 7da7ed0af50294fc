SELECT 'tier_distribution' AS check_type, risk_tier, sellers,
       (100 * sellers / (SELECT count(*) FROM mart_seller_risk))::DECIMAL(28, 12)::DECIMAL(4, 1) AS pct
FROM value_by_risk_tier
ORDER BY sellers DESC, risk_tier
