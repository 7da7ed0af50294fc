SELECT * EXCLUDE (rated, severe, weak),
       CASE WHEN NOT rated THEN 'WATCH' WHEN severe THEN 'HIGH' WHEN weak THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
FROM (
    SELECT *,
           delivered_orders >= 10 AS rated,
           avg_review_score < if(late_delivery_rate > 0.30, 3.5, 3.0) AS severe,
           avg_review_score < 3.8 OR late_delivery_rate > 0.10 AS weak
    FROM int_seller_metrics)
