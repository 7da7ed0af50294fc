SELECT 'date' AS late_rule,
       (SELECT count(*) FROM int_order_facts WHERE is_late) AS late_orders,
       count(*) AS high_risk_sellers,
       ifnull(sum(total_revenue), 0)::DECIMAL(18, 2) AS value_at_risk
FROM seller_risk_tier
WHERE risk_tier = 'HIGH'
UNION ALL
SELECT 'timestamp',
       (SELECT count(*) FROM stg_orders WHERE order_delivered_customer_date > order_estimated_delivery_date),
       count(*),
       ifnull(sum(total_revenue), 0)::DECIMAL(18, 2)
FROM timestamp_rule_tiers
WHERE timestamp_tier = 'HIGH'
