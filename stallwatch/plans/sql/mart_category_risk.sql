SELECT category_en, risk_tier, seller_count,
       part::DECIMAL(18, 0) AS total_revenue,
       whole::DECIMAL(18, 0) AS category_total_revenue,
       (100 * part / nullif(whole, 0))::DECIMAL(28, 12)::DECIMAL(5, 2) AS pct_of_category_revenue
FROM (
    SELECT *, total_revenue AS part, sum(total_revenue) OVER (PARTITION BY category_en) AS whole
    FROM category_tier_totals)
