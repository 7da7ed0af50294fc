SELECT * EXCLUDE (order_status),
       make_date(year(order_purchase_timestamp), month(order_purchase_timestamp), 1) AS order_year_month
FROM market_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
