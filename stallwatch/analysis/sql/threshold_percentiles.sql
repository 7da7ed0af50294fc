SELECT review[1]::DECIMAL(3, 2) AS p25_review,
       review[2]::DECIMAL(3, 2) AS p50_review,
       review[3]::DECIMAL(3, 2) AS p75_review,
       late[1]::DECIMAL(5, 4) AS p25_late,
       late[2]::DECIMAL(5, 4) AS p50_late,
       late[3]::DECIMAL(5, 4) AS p75_late
FROM (
    SELECT quantile_cont(avg_review_score::DOUBLE, [0.25, 0.5, 0.75])::DECIMAL(28, 12)[] AS review,
           quantile_cont(late_delivery_rate::DOUBLE, [0.25, 0.5, 0.75])::DECIMAL(28, 12)[] AS late
    FROM seller_risk_tier
    WHERE risk_tier <> 'WATCH')
