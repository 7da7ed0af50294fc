SELECT risk_tier,
       count(*) AS sellers,
       sum(seller.total_revenue)::DECIMAL(18, 2) AS total_revenue,
       (((200 * sum(seller.total_revenue))::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2) AS avg_revenue
FROM mart_seller_risk AS seller
GROUP BY risk_tier
