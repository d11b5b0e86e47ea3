WITH instruments AS (
    SELECT market_id, period_no, sum(quantity_push) AS push
    FROM dated_pushes WHERE driver IN ('technology', 'sellers', 'input_price') GROUP BY ALL
),
steps AS (
    SELECT market_id, ln(1 + price_simple) AS x, ln(1 + quantity_simple) AS y,
        coalesce(push, 0)::DOUBLE AS z
    FROM monthly_changes LEFT JOIN instruments USING (market_id, period_no)
    WHERE quantity_simple > -1
),
fits AS (
    SELECT market_id, count(*) AS n_steps,
        if(var_pop(x) > 1e-9, -covar_pop(x, y) / var_pop(x), NULL) AS naive,
        if(abs(covar_pop(z, x)) > 1e-9, -covar_pop(z, y) / covar_pop(z, x), NULL) AS led
    FROM steps
    GROUP BY ALL
)
SELECT market_id, n_steps, if(abs(naive) <= 1e-9, 0, naive) AS naive_elasticity,
    if(abs(led) <= 1e-9, 0, led) AS supply_led_elasticity
FROM fits
WHERE n_steps >= 12
