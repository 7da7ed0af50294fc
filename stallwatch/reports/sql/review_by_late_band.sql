SELECT CASE
           WHEN late_delivery_rate > 0.30 THEN '>30%'
           WHEN late_delivery_rate > 0.20 THEN '20-30%'
           WHEN late_delivery_rate > 0.10 THEN '10-20%'
           WHEN late_delivery_rate > 0.05 THEN '5-10%'
           ELSE '0-5%'
       END AS late_band,
       count(*) AS sellers,
       avg(avg_review_score)::DECIMAL(28, 12)::DECIMAL(3, 2) AS avg_review_score
FROM mart_seller_correlation
GROUP BY ALL
