SELECT DISTINCT ON (order_id) * EXCLUDE (updated_at, update_id), update_id AS last_update_id
FROM (SELECT * FROM market_orders UNION ALL BY NAME SELECT * FROM order_updates)
ORDER BY order_id, updated_at DESC NULLS LAST, update_id DESC
