SELECT is_late, count(*) AS order_count FROM delivery_metrics WHERE delivery_days_vs_estimate = 0 GROUP BY ALL
