SELECT (avg_review_score - avg_review_score % 0.5)::DECIMAL(2, 1) AS score_bin, count(*) AS sellers
FROM mart_seller_correlation
GROUP BY ALL
