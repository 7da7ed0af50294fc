SELECT 'revenue_reconciliation' AS check_type, *
FROM (
    SELECT 'mart_seller_risk' AS relation, mart_revenue, source_revenue FROM validate_seller_risk
    UNION ALL SELECT 'mart_revenue_concentration', mart_revenue, source_revenue FROM validate_revenue_concentration
    UNION ALL SELECT 'mart_category_risk', mart_revenue, source_revenue FROM validate_category_risk)
