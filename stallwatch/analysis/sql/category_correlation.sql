SELECT category_en, count(*) AS sellers, nullif(corr(score_rank, late_rank), 'NaN'::DOUBLE) AS spearman_r
FROM (
    SELECT category_en,
           dense_rank() OVER (PARTITION BY category_en ORDER BY avg_review_score) AS score_rank,
           dense_rank() OVER (PARTITION BY category_en ORDER BY late_delivery_rate) AS late_rank
    FROM seller_category_scorecard
    WHERE category_tier <> 'WATCH' AND avg_review_score IS NOT NULL)
GROUP BY ALL
