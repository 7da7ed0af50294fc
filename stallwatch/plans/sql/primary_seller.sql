SELECT DISTINCT ON (order_id) *
FROM seller_subtotals
ORDER BY order_id, seller_revenue DESC, seller_id
