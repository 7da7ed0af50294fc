SELECT seller_id,
       (100 * reached / nullif(max(reached) OVER (), 0))::DECIMAL(28, 12)::DECIMAL(5, 2) AS cumulative_revenue_pct
FROM (
    SELECT seller_id, sum(total_revenue) OVER (ORDER BY total_revenue DESC, seller_id) AS reached
    FROM int_seller_metrics)
