SELECT seller_id,
       all_orders,
       ifnull(done.delivered_orders, 0) AS delivered_orders,
       (cancelled_orders / all_orders)::DECIMAL(28, 12)::DECIMAL(5, 4) AS cancellation_rate,
       ifnull(done.late_delivery_count, 0) AS late_delivery_count,
       ifnull(done.late_delivery_count / done.delivered_orders, 0)::DECIMAL(28, 12)::DECIMAL(5, 4)
           AS late_delivery_rate,
       avg_review_score,
       low_rating_pct,
       ifnull(done.total_revenue, 0)::DECIMAL(18, 2) AS total_revenue
FROM seller_order_counts
LEFT JOIN seller_performance AS done USING (seller_id)
