SELECT seller_id,
       (100 * total_revenue / (SELECT nullif(sum(total_revenue), 0) FROM int_seller_metrics))
           ::DECIMAL(28, 12)::DECIMAL(5, 2) AS revenue_share_pct
FROM int_seller_metrics
