SELECT seller_state, customer_state,
       count(*) AS delivered_orders,
       (count(*) FILTER (is_late) / count(*))::DECIMAL(28, 12)::DECIMAL(5, 4) AS late_delivery_rate,
       avg(avg_review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS avg_review_score,
       sum(fact.total_revenue)::DECIMAL(18, 2) AS total_revenue,
       median(delivery_days_total::DOUBLE)::DECIMAL(8, 1) AS median_delivery_days,
       sum(if(risk_tier = 'HIGH', fact.total_revenue, 0))::DECIMAL(18, 2) AS value_at_risk
FROM tiered_facts AS fact
LEFT JOIN sellers USING (seller_id)
GROUP BY seller_state, customer_state
