WITH predictions AS (
    SELECT market_id, unnest(['price', 'quantity']) AS measure_kind,
        unnest([price_effect, quantity_effect]) AS effect,
        unnest([price_move, quantity_move]) AS seen
    FROM net_shock_effect JOIN diagnose_market_moves USING (market_id, period_no)
)
SELECT market_id, measure_kind,
    count(*) FILTER (effect = 'up' AND seen = 1 OR effect = 'down' AND seen = -1) AS n_hits,
    count(*) FILTER (effect = 'up' AND seen = -1 OR effect = 'down' AND seen = 1) AS n_misses,
    count(*) FILTER (effect IN ('up', 'down') AND seen = 0) AS n_flat,
    count(*) FILTER (effect IN ('ambiguous', 'none')) AS n_open,
    n_hits / nullif(n_hits + n_misses, 0) AS hit_rate
FROM predictions
GROUP BY market_id, measure_kind
