SELECT dataset, row_count, total_revenue::DECIMAL(18, 2) AS total_revenue
FROM (
    SELECT 'int_order_facts', count(*), sum(total_revenue) FROM int_order_facts
    UNION ALL SELECT 'mart_seller_risk', count(*), sum(total_revenue) FROM mart_seller_risk
    UNION ALL SELECT 'mart_revenue_concentration', count(*), sum(total_revenue) FROM mart_revenue_concentration
    UNION ALL SELECT 'mart_category_risk', count(*), sum(total_revenue::DECIMAL(18, 2)) FROM mart_category_risk
    UNION ALL SELECT 'mart_seller_correlation', count(*), NULL FROM mart_seller_correlation
) AS exported (dataset, row_count, total_revenue)
