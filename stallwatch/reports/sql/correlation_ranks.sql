SELECT *,
       dense_rank() OVER (ORDER BY avg_review_score) AS rank_review_score,
       dense_rank() OVER (ORDER BY late_delivery_rate) AS rank_late_delivery
FROM mart_seller_correlation
