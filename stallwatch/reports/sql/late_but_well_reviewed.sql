SELECT *
FROM mart_seller_correlation
WHERE late_delivery_rate > 0.20 AND avg_review_score > 4.0
