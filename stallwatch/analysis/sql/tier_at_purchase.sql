WITH purchases AS (
    SELECT order_id, seller_id, total_revenue AS order_value, order_purchase_timestamp AS moment
    FROM market_orders
    JOIN primary_seller USING (order_id)
    JOIN order_revenue USING (order_id)
    WHERE moment IS NOT NULL
), history AS (
    SELECT purchase.order_id,
           any_value(past.is_late) AS was_late,
           avg(review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS known_score
    FROM purchases AS purchase
    JOIN timed_facts AS past ON past.seller_id = purchase.seller_id AND past.order_delivered_customer_date < moment
    LEFT JOIN order_reviews AS review ON review.order_id = past.order_id AND review_answer_timestamp < moment
    GROUP BY purchase.order_id, past.order_id
), known AS (
    SELECT order_id,
           count(*) AS delivered,
           (count(*) FILTER (was_late) / count(*))::DECIMAL(28, 12)::DECIMAL(5, 4) AS late,
           avg(known_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS score
    FROM history
    GROUP BY order_id
)
SELECT order_id, seller_id, order_value,
       ifnull(delivered, 0) AS delivered_orders,
       ifnull(late, 0)::DECIMAL(5, 4) AS late_delivery_rate,
       score AS avg_review_score,
       CASE WHEN delivered_orders < 10 THEN 'WATCH'
            WHEN score < if(late > 0.30, 3.5, 3.0) THEN 'HIGH'
            WHEN score < 3.8 OR late > 0.10 THEN 'MEDIUM'
            ELSE 'LOW' END AS known_tier
FROM purchases
LEFT JOIN known USING (order_id)
