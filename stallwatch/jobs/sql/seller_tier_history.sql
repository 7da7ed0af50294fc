SELECT seller_id,
       month AS valid_from,
       lead(month) OVER (PARTITION BY seller_id ORDER BY month) AS valid_to,
       risk_tier, previous_tier, delivered_orders
FROM cumulative_tiers
WHERE risk_tier IS DISTINCT FROM previous_tier
