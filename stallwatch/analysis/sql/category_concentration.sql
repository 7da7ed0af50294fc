SELECT category_en,
       count(*) AS sellers,
       whole::DECIMAL(18, 2) AS total_revenue,
       min(place) FILTER (reached >= 0.5 * whole) AS sellers_to_50,
       min(place) FILTER (reached >= 0.8 * whole) AS sellers_to_80,
       arg_min(seller_id, place) AS top_seller_id,
       arg_min(risk_tier, place) AS top_seller_tier,
       (100 * min(reached) / whole)::DECIMAL(28, 12)::DECIMAL(5, 2) AS top_seller_pct
FROM (
    SELECT *,
           row_number() OVER largest_first AS place,
           sum(total_revenue) OVER largest_first AS reached,
           sum(total_revenue) OVER (PARTITION BY category_en) AS whole
    FROM seller_category_revenue
    WINDOW largest_first AS (PARTITION BY category_en ORDER BY total_revenue DESC, seller_id))
WHERE whole > 0
GROUP BY category_en, whole
