SELECT seller_id, late_delivery_rate, avg_review_score
FROM seller_risk_tier
WHERE risk_tier <> 'WATCH' AND avg_review_score IS NOT NULL
