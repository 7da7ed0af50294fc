SELECT count(*) AS row_count,
       min(avg_review_score) AS min_score,
       max(avg_review_score) AS max_score,
       avg(avg_review_score) AS avg_score,
       median(late_delivery_rate::DOUBLE) AS median_late_rate
FROM int_seller_metrics
