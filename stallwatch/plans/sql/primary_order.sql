SELECT order_id, seller_id, product_category_en
FROM category_rank
SEMI JOIN primary_seller USING (order_id, seller_id)
WHERE category_rn = 1
