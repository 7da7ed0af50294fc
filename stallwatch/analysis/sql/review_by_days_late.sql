SELECT greatest(-delivery_days_vs_estimate, 0)::INTEGER AS days_late,
       count(*) AS order_count,
       count(fact.avg_review_score) AS reviewed_orders,
       avg(fact.avg_review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS avg_review_score,
       (count(*) FILTER (fact.avg_review_score <= 2) / count(*))::DECIMAL(28, 12)::DECIMAL(5, 4) AS low_rating_pct
FROM int_order_facts AS fact
WHERE delivery_days_vs_estimate IS NOT NULL
GROUP BY days_late
