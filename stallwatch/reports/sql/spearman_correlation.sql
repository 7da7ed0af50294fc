SELECT count(*) AS sellers, nullif(corr(rank_review_score, rank_late_delivery), 'NaN'::DOUBLE) AS spearman_r
FROM correlation_ranks
