SELECT order_status,
       risk_tier,
       count(*) AS order_count,
       count(*) FILTER (order_id IN (SELECT order_id FROM int_order_facts)) AS fact_orders,
       count(DISTINCT customer_id) FILTER (customer_id IN (SELECT customer_id FROM customers)) AS listed_customers,
       ifnull(sum(total_revenue), 0)::DECIMAL(18, 2) AS order_value,
       ifnull(sum(amount), 0)::DECIMAL(18, 2) AS paid
FROM market_orders
LEFT JOIN primary_seller USING (order_id)
LEFT JOIN order_revenue USING (order_id)
LEFT JOIN (SELECT order_id, sum(payment_value) AS amount FROM order_payments GROUP BY ALL) USING (order_id)
LEFT JOIN (SELECT seller_id, risk_tier FROM seller_risk_tier) USING (seller_id)
GROUP BY order_status, risk_tier
