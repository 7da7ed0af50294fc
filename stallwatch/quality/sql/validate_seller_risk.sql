SELECT count(*) AS row_count,
       count(DISTINCT seller_id) AS unique_sellers,
       count(*) - count(risk_tier) AS null_tiers,
       sum(total_revenue)::DECIMAL(18, 0) AS mart_revenue,
       (SELECT sum(total_revenue) FROM int_seller_metrics)::DECIMAL(18, 0) AS source_revenue,
       sum(revenue_share_pct)::DECIMAL(18, 2) AS total_share
FROM mart_seller_risk
