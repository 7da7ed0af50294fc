WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY order_delivered_customer_date, order_id) AS place
    FROM timed_facts
), checks AS (
    SELECT seller_id,
           min(product_category_en) FILTER (place = 1) AS category_en,
           count(*) >= 10 AS checked,
           avg(avg_review_score) FILTER (place <= 10)::DECIMAL(28, 12)::DECIMAL(3, 2) AS score,
           checked AND score < if(count(*) FILTER (is_late AND place <= 10) > 3, 3.5, 3.0) AS flagged,
           sum(total_revenue) FILTER (place > 10) AS later_value
    FROM numbered
    GROUP BY seller_id
)
SELECT category_en,
       count(*) AS sellers,
       count(*) FILTER (checked) AS checked_sellers,
       count(*) FILTER (flagged) AS flagged_sellers,
       count(*) FILTER (risk_tier = 'HIGH') AS high_risk_sellers,
       count(*) FILTER (flagged AND risk_tier = 'HIGH') AS caught_sellers,
       ifnull(sum(total_revenue) FILTER (risk_tier = 'HIGH'), 0)::DECIMAL(18, 2) AS value_at_risk,
       ifnull(sum(later_value) FILTER (flagged AND risk_tier = 'HIGH'), 0)::DECIMAL(18, 2) AS avoidable_value
FROM checks
JOIN seller_risk_tier USING (seller_id)
GROUP BY category_en
