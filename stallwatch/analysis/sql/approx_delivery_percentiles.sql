SELECT order_year_month, risk_tier, order_count,
       sorted_days[(50 * order_count + 99) // 100] AS p50_days,
       sorted_days[(90 * order_count + 99) // 100] AS p90_days,
       sorted_days[(99 * order_count + 99) // 100] AS p99_days
FROM (
    SELECT order_year_month, risk_tier, count(*) AS order_count,
           list_sort(list(delivery_days_total::INTEGER)) AS sorted_days
    FROM tiered_facts
    WHERE delivery_days_total IS NOT NULL
    GROUP BY ALL)
