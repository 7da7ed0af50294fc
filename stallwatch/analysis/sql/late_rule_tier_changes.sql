SELECT seller_id, late_delivery_rate AS date_late_rate, risk_tier AS date_tier, timestamp_late_rate, timestamp_tier,
       late_orders - late_delivery_count AS wrongly_late_orders, total_revenue
FROM timestamp_rule_tiers
WHERE risk_tier <> timestamp_tier
