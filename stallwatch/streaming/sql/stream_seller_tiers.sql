SELECT * FROM seller_risk_tier
