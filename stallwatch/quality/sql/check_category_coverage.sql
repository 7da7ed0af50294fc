SELECT 'grain' AS check_type, row_count, categories FROM validate_category_risk
