SELECT count(*) AS row_count,
       count(DISTINCT seller_id) AS unique_sellers,
       max(cumulative_revenue_pct) AS max_revenue_pct,
       max(cumulative_seller_pct) AS max_seller_pct,
       count(*) - count(total_revenue + cumulative_revenue_pct + cumulative_seller_pct) AS null_rows,
       sum(total_revenue)::DECIMAL(18, 0) AS mart_revenue,
       (SELECT sum(total_revenue) FROM int_seller_metrics)::DECIMAL(18, 0) AS source_revenue
FROM mart_revenue_concentration
