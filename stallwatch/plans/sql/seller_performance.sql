SELECT seller_id,
       count(*) AS delivered_orders,
       count(*) FILTER (is_late) AS late_delivery_count,
       avg(fact.avg_review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS avg_review_score,
       (count(*) FILTER (fact.avg_review_score <= 2) / count(*))::DECIMAL(28, 12)::DECIMAL(5, 4) AS low_rating_pct,
       coalesce(sum(fact.total_revenue), 0)::DECIMAL(18, 2) AS total_revenue
FROM int_order_facts AS fact
GROUP BY seller_id
