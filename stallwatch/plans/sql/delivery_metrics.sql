SELECT order_id,
       date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)::DECIMAL(8, 1)
           AS delivery_days_total,
       date_diff('day', order_delivered_customer_date::DATE, order_estimated_delivery_date::DATE)::DECIMAL(8, 1)
           AS delivery_days_vs_estimate,
       delivery_days_vs_estimate < 0 AS is_late
FROM stg_orders
