SELECT 'calendar_dimension' AS report_table, count(*) AS row_count FROM calendar_dimension
UNION ALL SELECT 'platform_kpis', count(*) FROM platform_kpis
UNION ALL SELECT 'platform_kpis_for_period', count(*) FROM platform_kpis_for_period
UNION ALL SELECT 'value_by_risk_tier', count(*) FROM value_by_risk_tier
UNION ALL SELECT 'monthly_value_trend', count(*) FROM monthly_value_trend
UNION ALL SELECT 'review_score_distribution', count(*) FROM review_score_distribution
UNION ALL SELECT 'review_by_late_band', count(*) FROM review_by_late_band
UNION ALL SELECT 'pareto_cutoffs', count(*) FROM pareto_cutoffs
UNION ALL SELECT 'correlation_ranks', count(*) FROM correlation_ranks
UNION ALL SELECT 'spearman_correlation', count(*) FROM spearman_correlation
UNION ALL SELECT 'risk_scatter', count(*) FROM risk_scatter
UNION ALL SELECT 'category_tier_heatmap', count(*) FROM category_tier_heatmap
UNION ALL SELECT 'high_risk_sellers', count(*) FROM high_risk_sellers
