SELECT target_pct,
       1 + count(*) FILTER (cumulative_revenue_pct < target_pct) AS sellers,
       (100 * sellers / count(*))::DECIMAL(28, 12)::DECIMAL(5, 2) AS seller_pct
FROM (SELECT *, unnest([50, 80]) AS target_pct FROM mart_revenue_concentration)
GROUP BY target_pct
HAVING sum(total_revenue) > 0
