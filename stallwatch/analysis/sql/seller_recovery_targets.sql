-- Tries every number of further orders up to ten times the seller's own, which is always enough.
SELECT seller_id, risk_tier, delivered_orders, late_delivery_rate, avg_review_score,
       min(more) FILTER ((late_delivery_count / (delivered_orders + more))::DECIMAL(28, 12)::DECIMAL(5, 4) <= 0.10)
           AS on_time_orders_needed,
       min(more) FILTER (
           stars IS NULL OR ((stars + 5 * more) / (reviewed + more))::DECIMAL(28, 12)::DECIMAL(3, 2) >= 3.8
       ) AS five_star_orders_needed
FROM seller_risk_tier
JOIN (
    SELECT seller_id, sum(avg_review_score) AS stars, count(avg_review_score) AS reviewed,
           unnest(range(10 * count(*))) AS more
    FROM int_order_facts
    GROUP BY seller_id) USING (seller_id)
WHERE risk_tier IN ('HIGH', 'MEDIUM')
GROUP BY ALL
