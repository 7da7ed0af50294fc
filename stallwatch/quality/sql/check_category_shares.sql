SELECT 'revenue_integrity' AS check_type, invalid_categories FROM validate_category_risk
