SELECT *
FROM seller_risk_tier
JOIN seller_revenue_share USING (seller_id)
JOIN revenue_at_risk USING (seller_id, risk_tier)
JOIN seller_risk_rank USING (seller_id)
