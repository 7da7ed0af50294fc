SELECT seller_id, total_revenue, risk_tier
FROM mart_seller_risk
ORDER BY total_revenue DESC, seller_id
LIMIT 2
