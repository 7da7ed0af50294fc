-- The order facts that have a seller, with that seller's tier.
SELECT fact.*, risk_tier
FROM int_order_facts AS fact
JOIN seller_risk_tier USING (seller_id)
