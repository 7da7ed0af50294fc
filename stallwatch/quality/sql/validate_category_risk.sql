SELECT ifnull(sum(tiers), 0)::BIGINT AS row_count,
       count(category_en) AS categories,
       ifnull(sum(tiers) FILTER (regexp_full_match(ifnull(category_en, ''), ' *')), 0)::BIGINT AS empty_rows,
       count(*) FILTER (share NOT BETWEEN 99.99 AND 100.01) AS invalid_categories,
       sum(revenue)::DECIMAL(18, 0) AS mart_revenue,
       (SELECT sum(total_revenue) FROM int_order_facts)::DECIMAL(18, 0) AS source_revenue
FROM (
    SELECT category_en, count(*) AS tiers, sum(pct_of_category_revenue) AS share, sum(total_revenue) AS revenue
    FROM mart_category_risk
    GROUP BY ALL)
