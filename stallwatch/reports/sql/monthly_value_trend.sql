SELECT month_start AS order_year_month,
       count(order_id) AS order_count,
       ifnull(sum(total_revenue), 0)::DECIMAL(18, 2) AS gmv
FROM (SELECT DISTINCT month_start FROM calendar_dimension)
LEFT JOIN int_order_facts AS fact ON fact.order_year_month = month_start
GROUP BY month_start
