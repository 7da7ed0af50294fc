WITH counts AS (
    SELECT seller_id, risk_tier, delivered_orders,
           unnest(['late', 'low']) AS measure,
           unnest([late_delivery_count, ifnull(low_rated, 0)]) AS hits
    FROM seller_risk_tier
    LEFT JOIN (SELECT seller_id, count(*) AS low_rated FROM int_order_facts WHERE avg_review_score <= 2 GROUP BY ALL)
        USING (seller_id)
), priors AS (
    SELECT measure,
           avg(hits / delivered_orders) AS m,
           m * (1 - m) / nullif(var_pop(hits / delivered_orders), 0) - 1 AS k
    FROM counts
    WHERE risk_tier <> 'WATCH'
    GROUP BY measure
)
SELECT seller_id, delivered_orders,
       max(expected) FILTER (measure = 'late') AS expected_late_rate,
       max(expected) FILTER (measure = 'low') AS expected_low_rating_rate
FROM (
    SELECT *, if(k > 0, (hits + k * m) / (delivered_orders + k), m) AS expected
    FROM counts
    LEFT JOIN priors USING (measure)
    WHERE risk_tier = 'WATCH')
GROUP BY ALL
