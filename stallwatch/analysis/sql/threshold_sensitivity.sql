WITH scenarios AS (
    SELECT *
    FROM unnest([5, 10, 20]) AS a (min_orders),
         unnest([2.8, 3.0, 3.2]::DECIMAL(3, 2)[]) AS b (high_score),
         unnest([0.25, 0.30, 0.35]::DECIMAL(3, 2)[]) AS c (high_late),
         unnest([0.05, 0.10, 0.15]::DECIMAL(3, 2)[]) AS d (medium_late)
), rerated AS (
    SELECT *,
           CASE
               WHEN seller_id IS NULL THEN NULL
               WHEN delivered_orders < min_orders THEN 'WATCH'
               WHEN avg_review_score < if(late_delivery_rate > high_late, 3.5, high_score) THEN 'HIGH'
               WHEN avg_review_score < 3.8 OR late_delivery_rate > medium_late THEN 'MEDIUM'
               ELSE 'LOW'
           END AS tier
    FROM scenarios
    LEFT JOIN seller_risk_tier ON true
)
SELECT min_orders, high_score, high_late, medium_late,
       count(*) FILTER (tier = 'HIGH') AS high_sellers,
       count(*) FILTER (tier = 'MEDIUM') AS medium_sellers,
       count(*) FILTER (tier = 'LOW') AS low_sellers,
       count(*) FILTER (tier = 'WATCH') AS watch_sellers,
       ifnull(sum(total_revenue) FILTER (tier = 'HIGH'), 0)::DECIMAL(18, 2) AS value_at_risk,
       count(*) FILTER (tier <> risk_tier) AS changed_sellers
FROM rerated
GROUP BY ALL
