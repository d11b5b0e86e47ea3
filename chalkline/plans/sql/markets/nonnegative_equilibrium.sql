-- Evaluates every curve at every kink of its market, then interpolates excess supply.
WITH lawful AS (
    SELECT * FROM usable_curves
    WHERE NOT (side = 'demand' AND b > 0 OR side = 'supply' AND b < 0)
    QUALIFY count(DISTINCT side) OVER (PARTITION BY market_id) = 2
),
kinks AS (
    SELECT market_id, -a / b AS price FROM lawful WHERE b <> 0 AND -a / b > 0
    UNION SELECT market_id, 0 FROM lawful
),
excesses AS (
    SELECT market_id, price, sum(b) FILTER (side = 'supply') AS final_slope,
        fsum(if(side = 'supply', 1, -1) * greatest(0, a + b * price)) AS excess
    FROM kinks JOIN lawful USING (market_id)
    GROUP BY ALL
),
candidates AS (
    SELECT market_id,
        CASE WHEN excess >= -1e-9 THEN price
            WHEN lead(excess) OVER rising > 0 THEN price
                - excess * (lead(price) OVER rising - price) / (lead(excess) OVER rising - excess)
            WHEN lead(excess) OVER rising IS NULL AND final_slope > 0
                THEN price - excess / final_slope END AS price
    FROM excesses
    WINDOW rising AS (PARTITION BY market_id ORDER BY price)
),
trades AS (
    SELECT market_id, eq_price,
        sum(greatest(0, a + b * eq_price)) FILTER (side = 'demand') AS demand,
        count(*) FILTER (side = 'demand' AND a + b * eq_price > 1e-6) AS n_buyers,
        count(*) FILTER (side = 'supply' AND a + b * eq_price > 1e-6) AS n_sellers
    FROM lawful
    JOIN (SELECT market_id, min(price) AS eq_price FROM candidates GROUP BY ALL) USING (market_id)
    WHERE eq_price IS NOT NULL
    GROUP BY ALL
)
SELECT market_id, eq_price, if(demand < 1e-6, 0, demand) AS eq_quantity, n_buyers, n_sellers
FROM (SELECT DISTINCT market_id FROM lawful) LEFT JOIN trades USING (market_id)
