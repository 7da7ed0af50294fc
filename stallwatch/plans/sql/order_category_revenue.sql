SELECT order_id, seller_id, product_category_en, sum(total_item_revenue)::DECIMAL(12, 2) AS category_revenue
FROM stg_order_items
LEFT JOIN stg_products USING (product_id)
GROUP BY ALL
