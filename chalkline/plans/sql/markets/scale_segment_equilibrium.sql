WITH scaled AS (
    SELECT market_id, demand_a - domestic_a AS rest_a, demand_b - domestic_b AS rest_b,
        supply_b - (domestic_b + 1.5 * rest_b) AS steepness,
        if(abs(steepness) > 1e-9, (domestic_a + 1.5 * rest_a - supply_a) / steepness, NULL)
            AS price,
        supply_a + supply_b * price AS quantity
    FROM market_lines
)
SELECT market_id, if(abs(rest_a) <= 1e-9, 0, rest_a) AS residual_intercept,
    if(abs(rest_b) <= 1e-9, 0, rest_b) AS residual_slope,
    eq_price AS old_price, eq_quantity AS old_quantity,
    if(abs(price) <= 1e-9, 0, price) AS new_price,
    if(abs(quantity) <= 1e-9, 0, quantity) AS new_quantity
FROM scaled JOIN linear_equilibrium USING (market_id)
WHERE eq_kind <> 'one_sided'
