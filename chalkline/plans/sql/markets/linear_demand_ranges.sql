SELECT market_id, -demand_a / demand_b AS choke_price, choke_price / 2 AS unit_price,
    unit_price * (demand_a + demand_b * unit_price) AS max_revenue, eq_price,
    CASE WHEN eq_price IS NULL OR eq_price <= 0 OR eq_price >= choke_price - 1e-9 THEN NULL
        WHEN abs(eq_price - unit_price) <= 1e-9 THEN 'unit'
        WHEN eq_price > unit_price THEN 'elastic' ELSE 'inelastic' END AS eq_range
FROM market_lines JOIN linear_equilibrium USING (market_id)
WHERE demand_a > 1e-9 AND demand_b < -1e-9
