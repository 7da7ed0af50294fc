SELECT count(*) AS row_count,
       count(DISTINCT order_id) AS unique_orders,
       row_count - unique_orders AS duplicates,
       count(*) FILTER (delivery_days_vs_estimate = 0 AND NOT is_late) AS same_day_on_time,
       count(*) FILTER (delivery_days_vs_estimate = 0 AND is_late) AS same_day_late
FROM int_order_facts
