SELECT *, row_number() OVER by_value AS category_rn
FROM order_category_revenue
WINDOW by_value AS (PARTITION BY order_id, seller_id ORDER BY category_revenue DESC, product_category_en NULLS LAST)
