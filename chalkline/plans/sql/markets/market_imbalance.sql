SELECT market_id, price, qd, qs, if(abs(qs - qd) <= 1e-9, 0, qs - qd) AS gap,
    CASE WHEN gap > 0 THEN 'surplus' WHEN gap < 0 THEN 'shortage' ELSE 'equilibrium' END AS balance,
    CASE WHEN gap > 0 THEN -1 WHEN gap < 0 THEN 1 ELSE 0 END AS price_pressure
FROM market_schedule
WHERE qd IS NOT NULL AND qs IS NOT NULL
