SELECT 'missing_tiers' AS check_type, null_tiers FROM validate_seller_risk
