SELECT seller_id, risk_tier, if(risk_tier = 'HIGH', total_revenue, NULL) AS revenue_at_risk
FROM seller_risk_tier
