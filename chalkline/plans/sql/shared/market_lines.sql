-- Each market's summed demand and supply coefficients.
SELECT market_id,
    sum(a) FILTER (side = 'demand') AS demand_a, sum(b) FILTER (side = 'demand') AS demand_b,
    sum(a) FILTER (side = 'supply') AS supply_a, sum(b) FILTER (side = 'supply') AS supply_b,
    coalesce(sum(a) FILTER (side = 'demand' AND segment = 'domestic'), 0) AS domestic_a,
    coalesce(sum(b) FILTER (side = 'demand' AND segment = 'domestic'), 0) AS domestic_b
FROM usable_curves
GROUP BY ALL
