SELECT order_id, seller_id, sum(total_item_revenue)::DECIMAL(12, 2) AS seller_revenue
FROM stg_order_items
GROUP BY ALL
