SELECT product_category_en AS category_en,
       count(DISTINCT seller_id) AS high_risk_sellers,
       count(DISTINCT product_id) AS exposed_products,
       sum(total_item_revenue)::DECIMAL(18, 2) AS exposed_value,
       count(DISTINCT product_id) FILTER (exclusive) AS exclusive_products,
       sum(if(exclusive, total_item_revenue, 0))::DECIMAL(18, 2) AS exclusive_value
FROM (
    SELECT *, bool_and(risk_tier = 'HIGH') OVER (PARTITION BY product_id) AS exclusive
    FROM stg_order_items
    SEMI JOIN stg_orders USING (order_id)
    JOIN seller_risk_tier USING (seller_id)
    WHERE product_id IS NOT NULL)
LEFT JOIN stg_products USING (product_id)
WHERE risk_tier = 'HIGH'
GROUP BY ALL
