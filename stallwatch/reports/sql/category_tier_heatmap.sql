SELECT category_en,
       ifnull(max(pct_of_category_revenue) FILTER (risk_tier = 'HIGH'), 0)::DECIMAL(5, 2) AS high_pct,
       ifnull(max(pct_of_category_revenue) FILTER (risk_tier = 'MEDIUM'), 0)::DECIMAL(5, 2) AS medium_pct,
       ifnull(max(pct_of_category_revenue) FILTER (risk_tier = 'WATCH'), 0)::DECIMAL(5, 2) AS watch_pct,
       ifnull(max(pct_of_category_revenue) FILTER (risk_tier = 'LOW'), 0)::DECIMAL(5, 2) AS low_pct
FROM mart_category_risk
GROUP BY ALL
