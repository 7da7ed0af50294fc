SELECT 'grain' AS check_type, *, row_count - unique_keys AS duplicates
FROM (
    SELECT 'int_order_facts' AS relation, row_count, unique_orders AS unique_keys FROM validate_order_facts
    UNION ALL SELECT 'mart_seller_risk', row_count, unique_sellers FROM validate_seller_risk
    UNION ALL SELECT 'mart_revenue_concentration', row_count, unique_sellers FROM validate_revenue_concentration)
