SELECT 'revenue_share' AS check_type, total_share FROM validate_seller_risk
