SELECT previous_tier, risk_tier,
       count(*) AS seller_months,
       (100 * seller_months / sum(seller_months) OVER (PARTITION BY previous_tier))::DECIMAL(28, 12)::DECIMAL(5, 2)
           AS pct_of_previous_tier
FROM cumulative_tiers
WHERE previous_tier IS NOT NULL
GROUP BY previous_tier, risk_tier
