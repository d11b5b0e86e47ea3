SELECT market_id, date_trunc('week', occurred_at)::DATE - days_back AS window_start,
    count(DISTINCT shock_id) AS n_events,
    CASE sum(DISTINCT price_push) WHEN 1 THEN 'up' WHEN -1 THEN 'down'
        ELSE 'ambiguous' END AS price_effect,
    CASE sum(DISTINCT quantity_push) WHEN 1 THEN 'up' WHEN -1 THEN 'down'
        ELSE 'ambiguous' END AS quantity_effect
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM dated_pushes)
WHERE price_push IS NOT NULL
GROUP BY ALL
