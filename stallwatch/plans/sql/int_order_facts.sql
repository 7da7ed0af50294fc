SELECT order_id, seller_id, order_year_month, total_revenue, avg_review_score,
       delivery_days_total, delivery_days_vs_estimate, is_late, product_category_en, customer_state
FROM stg_orders
JOIN delivery_metrics USING (order_id)
LEFT JOIN (SELECT * FROM primary_order JOIN order_revenue USING (order_id)) USING (order_id)
LEFT JOIN stg_reviews USING (order_id)
LEFT JOIN customers USING (customer_id)
