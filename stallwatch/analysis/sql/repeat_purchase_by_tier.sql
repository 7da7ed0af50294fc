WITH first_orders AS (
    SELECT DISTINCT ON (customer_id) *
    FROM timed_facts
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    ORDER BY customer_id, order_purchase_timestamp, order_id
), followed AS (
    SELECT *,
           EXISTS (
               SELECT 1
               FROM market_orders AS later
               WHERE later.customer_id = earliest.customer_id
                 AND later.order_purchase_timestamp > earliest.order_purchase_timestamp
                 AND later.order_purchase_timestamp::DATE <= earliest.order_purchase_timestamp::DATE + 90
           ) AS returned
    FROM first_orders AS earliest
)
SELECT order_year_month AS cohort_month, risk_tier, is_late,
       count(*) AS customers,
       count(*) FILTER (returned) AS returning_customers,
       avg(returned::INTEGER)::DECIMAL(28, 12)::DECIMAL(5, 4) AS return_rate
FROM followed
GROUP BY ALL
