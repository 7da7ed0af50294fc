SELECT ranked_by,
       (row_number() OVER (
           PARTITION BY ranked_by
           ORDER BY if(ranked_by = 'share', pct_of_category_revenue, total_revenue) DESC NULLS LAST, category_en
       ))::INTEGER AS place,
       category_en, total_revenue, pct_of_category_revenue
FROM (SELECT *, unnest(['share', 'value']) AS ranked_by FROM mart_category_risk)
WHERE risk_tier = 'HIGH' AND category_en <> 'Unknown'
QUALIFY place <= 3
