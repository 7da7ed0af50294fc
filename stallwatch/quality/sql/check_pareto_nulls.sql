SELECT 'null_check' AS check_type, null_rows FROM validate_revenue_concentration
