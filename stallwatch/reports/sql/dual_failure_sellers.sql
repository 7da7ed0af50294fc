SELECT *
FROM mart_seller_risk
WHERE risk_tier = 'HIGH' AND late_delivery_rate > 0.30 AND avg_review_score < 3.5
