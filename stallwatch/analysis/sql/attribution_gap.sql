SELECT part.seller_id,
       count(*) AS order_count,
       count(*) FILTER (order_sellers > 1) AS shared_orders,
       count(*) FILTER (part.seller_id = fact.seller_id) AS primary_orders,
       sum(seller_revenue)::DECIMAL(18, 2) AS own_revenue,
       sum(if(part.seller_id = fact.seller_id, total_revenue - seller_revenue, 0))::DECIMAL(18, 2) AS gained_revenue,
       sum(if(part.seller_id = fact.seller_id, 0, seller_revenue))::DECIMAL(18, 2) AS ceded_revenue,
       (own_revenue + gained_revenue - ceded_revenue)::DECIMAL(18, 2) AS attributed_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS order_sellers FROM seller_subtotals) AS part
JOIN int_order_facts AS fact USING (order_id)
GROUP BY part.seller_id
