SELECT in_period.*, all_time.* EXCLUDE (gmv, avg_review_score, on_time_pct)
FROM (
    SELECT ifnull(sum(total_revenue), 0)::DECIMAL(18, 2) AS gmv,
           avg(avg_review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS avg_review_score,
           avg(100 * (NOT is_late)::INTEGER)::DECIMAL(28, 12)::DECIMAL(5, 2) AS on_time_pct
    FROM int_order_facts
    WHERE order_year_month BETWEEN DATE '2018-01-01' AND DATE '2018-06-01') AS in_period
POSITIONAL JOIN platform_kpis AS all_time
