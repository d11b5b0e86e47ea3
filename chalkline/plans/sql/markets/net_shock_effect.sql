SELECT market_id, period_no, count(DISTINCT shock_id) AS n_events,
    CASE sum(DISTINCT price_push) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'ambiguous'
        ELSE 'none' END AS price_effect,
    CASE sum(DISTINCT quantity_push) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'ambiguous'
        ELSE 'none' END AS quantity_effect
FROM dated_pushes
GROUP BY ALL
