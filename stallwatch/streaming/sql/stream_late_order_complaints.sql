SELECT DISTINCT order_id, review_answer_timestamp, review_score, -delivery_days_vs_estimate::INTEGER AS days_late
FROM stg_orders
JOIN delivery_metrics USING (order_id)
JOIN order_reviews USING (order_id)
WHERE is_late
  AND review_score <= 2
  AND review_answer_timestamp BETWEEN order_estimated_delivery_date AND order_estimated_delivery_date + INTERVAL 30 DAY
