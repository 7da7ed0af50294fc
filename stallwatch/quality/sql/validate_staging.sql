SELECT (SELECT count(*) FROM stg_reviews) AS review_rows,
       (SELECT count(*) FROM stg_orders) AS order_rows,
       count(*) AS item_rows,
       (SELECT count(*) FROM stg_products) AS product_rows,
       (SELECT count(*) FROM stg_sellers) AS seller_rows,
       (SELECT count(*) FROM order_reviews) AS raw_review_rows,
       (SELECT count(order_id) FROM stg_reviews) AS reviewed_orders,
       (SELECT count(*) FILTER (order_status = 'delivered') FROM market_orders) AS delivered_rows,
       (SELECT count(*) FILTER (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
        FROM market_orders) AS delivered_gap,
       min(total_item_revenue) AS min_revenue,
       max(total_item_revenue) AS max_revenue,
       (SELECT count(*) FILTER (product_category_en = 'Unknown') FROM stg_products) AS unknown_products
FROM stg_order_items
