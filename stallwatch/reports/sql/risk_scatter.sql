SELECT category_en, seller_id, risk_tier, late_delivery_rate, avg_review_score, total_revenue
FROM slicer_choices
JOIN mart_seller_risk USING (seller_id)
WHERE risk_tier <> 'WATCH'
