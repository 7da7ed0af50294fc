SELECT *
FROM (VALUES
    ('stg_reviews', (SELECT count(*) FROM stg_reviews),
     'order_id,avg_review_score,review_count'),
    ('stg_orders', (SELECT count(*) FROM stg_orders),
     'order_id,customer_id,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,'
     || 'order_delivered_customer_date,order_estimated_delivery_date,order_year_month'),
    ('stg_order_items', (SELECT count(*) FROM stg_order_items),
     'order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value,total_item_revenue'),
    ('stg_products', (SELECT count(*) FROM stg_products),
     'product_id,product_category_en'),
    ('stg_sellers', (SELECT count(*) FROM stg_sellers),
     'seller_id,seller_zip_code_prefix,seller_city,seller_state'),
    ('int_order_facts', (SELECT count(*) FROM int_order_facts),
     'order_id,seller_id,order_year_month,total_revenue,avg_review_score,delivery_days_total,'
     || 'delivery_days_vs_estimate,is_late,product_category_en,customer_state'),
    ('int_seller_metrics', (SELECT count(*) FROM int_seller_metrics),
     'seller_id,all_orders,delivered_orders,cancellation_rate,late_delivery_count,late_delivery_rate,'
     || 'avg_review_score,low_rating_pct,total_revenue'),
    ('mart_seller_risk', (SELECT count(*) FROM mart_seller_risk),
     'seller_id,all_orders,delivered_orders,cancellation_rate,late_delivery_count,late_delivery_rate,'
     || 'avg_review_score,low_rating_pct,total_revenue,risk_tier,revenue_share_pct,revenue_at_risk,risk_rank'),
    ('mart_revenue_concentration', (SELECT count(*) FROM mart_revenue_concentration),
     'seller_id,total_revenue,revenue_rank,cumulative_revenue_pct,cumulative_seller_pct'),
    ('mart_category_risk', (SELECT count(*) FROM mart_category_risk),
     'category_en,risk_tier,seller_count,total_revenue,category_total_revenue,pct_of_category_revenue'),
    ('mart_seller_correlation', (SELECT count(*) FROM mart_seller_correlation),
     'seller_id,late_delivery_rate,avg_review_score')
) AS registered (relation, row_count, column_names)
