SELECT change_id,
    CASE WHEN old_price > 0 AND new_price > 0
        THEN (new_price - old_price) / ((old_price + new_price) / 2) END AS price_change,
    -abs(short_run_elasticity) * price_change AS short_run_change,
    -abs(long_run_elasticity) * price_change AS long_run_change,
    abs(reported_change / nullif(price_change, 0)) AS implied_elasticity,
    CASE WHEN abs(implied_elasticity - 1) <= 1e-9 THEN 'hold'
        WHEN implied_elasticity < 1 THEN 'raise'
        WHEN implied_elasticity > 1 THEN 'lower' END AS advice
FROM price_changes
