SELECT *
FROM slicer_choices
JOIN mart_seller_risk USING (seller_id)
WHERE risk_tier = 'HIGH'
