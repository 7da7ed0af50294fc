SELECT seller_id,
       count(*) AS late_orders,
       count(*) FILTER (order_delivered_carrier_date::DATE > deadline) AS late_handovers,
       count(*) FILTER (order_delivered_carrier_date::DATE <= deadline) AS carrier_delays,
       late_orders - late_handovers - carrier_delays AS unknown_cause
FROM timed_facts
JOIN (SELECT order_id, seller_id, min(shipping_limit_date)::DATE AS deadline FROM order_items GROUP BY ALL)
    USING (order_id, seller_id)
WHERE is_late
GROUP BY seller_id
