WITH RECURSIVE breaches AS (
    SELECT seller_id, order_year_month AS month, count(*) AS orders, count(*) FILTER (is_late) AS late
    FROM tiered_facts
    WHERE risk_tier = 'MEDIUM' AND order_year_month IS NOT NULL
    GROUP BY ALL
    HAVING 10 * late > orders
), spells (seller_id, first_month, last_month, months, delivered_orders, late_orders) AS (
    SELECT seller_id, month, month, 1, orders, late FROM breaches
    UNION ALL
    SELECT seller_id, first_month, month, months + 1, delivered_orders + orders, late_orders + late
    FROM spells
    JOIN breaches USING (seller_id)
    WHERE month = last_month + INTERVAL 1 MONTH
)
SELECT DISTINCT ON (seller_id) spells.*, total_revenue
FROM spells
JOIN int_seller_metrics USING (seller_id)
WHERE months >= 3
ORDER BY seller_id, months DESC, first_month DESC
