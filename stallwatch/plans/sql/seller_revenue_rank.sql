SELECT *, (100 * revenue_rank / count(*) OVER ())::DECIMAL(28, 12)::DECIMAL(5, 2) AS cumulative_seller_pct
FROM (SELECT seller_id, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank FROM int_seller_metrics)
