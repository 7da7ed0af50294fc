SELECT seller_id, rank() OVER worst_first AS risk_rank
FROM seller_risk_tier
WINDOW worst_first AS (
    ORDER BY list_position(['HIGH', 'MEDIUM', 'WATCH', 'LOW'], risk_tier),
             avg_review_score NULLS LAST, late_delivery_rate DESC, total_revenue DESC)
