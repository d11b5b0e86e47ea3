WITH solved AS (
    SELECT market_id,
        CASE WHEN demand_a + supply_a IS NULL THEN 'one_sided'
            WHEN abs(supply_b - demand_b) <= 1e-9 THEN 'parallel' ELSE 'solved' END AS eq_kind,
        if(eq_kind = 'solved', (demand_a - supply_a) / (supply_b - demand_b), NULL) AS price,
        supply_a + supply_b * price AS quantity
    FROM market_lines
)
SELECT market_id, eq_kind, if(abs(price) <= 1e-9, 0, price) AS eq_price,
    if(abs(quantity) <= 1e-9, 0, quantity) AS eq_quantity
FROM solved
