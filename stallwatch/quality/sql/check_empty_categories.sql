SELECT 'empty_categories' AS check_type, empty_rows FROM validate_category_risk
