SELECT product_category_en AS category_en, risk_tier, seller_id, sum(total_revenue)::DECIMAL(18, 2) AS total_revenue
FROM tiered_facts
GROUP BY ALL
