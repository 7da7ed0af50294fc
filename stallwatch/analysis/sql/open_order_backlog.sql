WITH tracked AS (
    SELECT risk_tier, total_revenue,
           order_purchase_timestamp::DATE AS bought,
           order_estimated_delivery_date::DATE AS promised,
           order_delivered_customer_date::DATE AS arrived
    FROM market_orders
    JOIN primary_seller USING (order_id)
    JOIN order_revenue USING (order_id)
    JOIN (SELECT seller_id, risk_tier FROM seller_risk_tier) USING (seller_id)
    WHERE bought IS NOT NULL
      AND order_status IS DISTINCT FROM 'canceled'
      AND (order_status IS DISTINCT FROM 'delivered' OR arrived IS NOT NULL)
), days AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS calendar_date FROM tracked
), states AS (
    SELECT *,
           bought <= calendar_date AND ifnull(arrived > calendar_date, true) AS is_open,
           is_open AND promised <= calendar_date AS is_overdue
    FROM days, tracked
)
SELECT calendar_date, risk_tier,
       count(*) FILTER (is_open) AS open_orders,
       ifnull(sum(total_revenue) FILTER (is_open), 0)::DECIMAL(18, 2) AS open_value,
       count(*) FILTER (is_overdue) AS overdue_orders,
       ifnull(sum(total_revenue) FILTER (is_overdue), 0)::DECIMAL(18, 2) AS overdue_value
FROM states
GROUP BY calendar_date, risk_tier
