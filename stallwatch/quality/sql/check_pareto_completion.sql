SELECT 'pareto_completion' AS check_type, max_revenue_pct, max_seller_pct FROM validate_revenue_concentration
