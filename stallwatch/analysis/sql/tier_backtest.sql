WITH known_scores AS (
    SELECT order_id, avg(review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS known_score
    FROM order_reviews
    WHERE review_answer_timestamp < TIMESTAMP '2018-03-01'
    GROUP BY ALL
), rated_then AS (
    SELECT seller_id,
           (count(*) FILTER (is_late) / count(*))::DECIMAL(28, 12)::DECIMAL(5, 4) AS late,
           avg(known_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS score,
           if(score < if(late > 0.30, 3.5, 3.0), 'HIGH', if(score < 3.8 OR late > 0.10, 'MEDIUM', 'LOW')) AS tier
    FROM timed_facts
    LEFT JOIN known_scores USING (order_id)
    WHERE order_delivered_customer_date < TIMESTAMP '2018-03-01'
    GROUP BY seller_id
    HAVING count(*) >= 10
)
SELECT ifnull(tier, 'WATCH') AS past_tier,
       count(DISTINCT seller_id) AS sellers,
       count(*) AS later_orders,
       (count(*) FILTER (is_late) / count(*))::DECIMAL(28, 12)::DECIMAL(5, 4) AS late_delivery_rate,
       avg(fact.avg_review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS avg_review_score,
       (count(*) FILTER (fact.avg_review_score <= 2) / count(*))::DECIMAL(28, 12)::DECIMAL(5, 4) AS low_rating_pct,
       sum(fact.total_revenue)::DECIMAL(18, 2) AS total_revenue
FROM timed_facts AS fact
LEFT JOIN rated_then USING (seller_id)
WHERE order_purchase_timestamp >= TIMESTAMP '2018-03-01'
GROUP BY past_tier
