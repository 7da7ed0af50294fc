SELECT order_id, sum(seller_revenue)::DECIMAL(12, 2) AS total_revenue
FROM seller_subtotals
GROUP BY ALL
