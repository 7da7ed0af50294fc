SELECT order_id, issue, order_status
FROM (
    SELECT order_id, order_status,
           order_approved_at < order_purchase_timestamp AS approved_before_purchase,
           order_delivered_carrier_date < order_approved_at AS carrier_before_approval,
           order_delivered_customer_date < order_delivered_carrier_date AS delivery_before_carrier,
           order_delivered_customer_date < order_purchase_timestamp AS delivery_before_purchase,
           order_status = 'delivered' AND order_delivered_customer_date IS NULL AS delivered_without_date,
           order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL
               AS dated_but_not_delivered
    FROM market_orders)
UNPIVOT (holds FOR issue IN (approved_before_purchase, carrier_before_approval, delivery_before_carrier,
                             delivery_before_purchase, delivered_without_date, dated_but_not_delivered))
WHERE holds
