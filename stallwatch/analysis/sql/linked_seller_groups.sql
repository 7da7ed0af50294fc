WITH RECURSIVE offers AS (
    SELECT DISTINCT seller_id, product_id FROM order_items
), links AS (
    SELECT DISTINCT one.seller_id, other.seller_id AS neighbour
    FROM offers AS one
    JOIN offers AS other USING (product_id)
), reached (seller_id, origin) AS (
    SELECT seller_id, seller_id FROM offers
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (seller_id) WHERE origin < neighbour
)
SELECT seller_id, group_id,
       count(*) OVER in_group AS group_sellers,
       risk_tier,
       count(revenue_at_risk) OVER in_group AS group_high_sellers,
       ifnull(sum(revenue_at_risk) OVER in_group, 0)::DECIMAL(18, 2) AS group_value_at_risk
FROM (SELECT seller_id, min(origin) AS group_id FROM reached GROUP BY ALL)
LEFT JOIN mart_seller_risk USING (seller_id)
WINDOW in_group AS (PARTITION BY group_id)
