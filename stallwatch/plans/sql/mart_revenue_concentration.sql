SELECT seller_id, total_revenue, revenue_rank, cumulative_revenue_pct, cumulative_seller_pct
FROM int_seller_metrics
JOIN seller_revenue_rank USING (seller_id)
JOIN cumulative_revenue_share USING (seller_id)
