-- DuckDB divides in doubles. Here and elsewhere, a cast to 12 decimals removes the noise before rounding half up.
SELECT order_id,
       (sum(review_score) / count(review_score))::DECIMAL(28, 12)::DECIMAL(3, 2) AS avg_review_score,
       count(*) AS review_count
FROM order_reviews
GROUP BY ALL
