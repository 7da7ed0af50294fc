-- The facts with a seller, with that seller's tier and with the order's customer and timestamps.
SELECT fact.*, staged.* EXCLUDE (order_id, order_year_month)
FROM tiered_facts AS fact
JOIN stg_orders AS staged USING (order_id)
