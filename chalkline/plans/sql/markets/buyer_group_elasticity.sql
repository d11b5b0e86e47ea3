WITH sums AS (
    SELECT market_id, 'segment' AS group_kind, coalesce(segment, 'unknown') AS segment,
        0::DOUBLE AS income, price, sum(quantity) AS quantity
    FROM valid_points WHERE side = 'demand' GROUP BY 1, 2, 3, 4, 5
    UNION ALL
    SELECT market_id, 'income', 'all', income, price, sum(quantity)
    FROM valid_points WHERE side = 'demand' AND income > 0 GROUP BY 1, 2, 3, 4, 5
),
steps AS (
    SELECT market_id, group_kind, segment, income, price AS price_low,
        lead(price) OVER rising AS price_high, quantity AS quantity_low,
        lead(quantity) OVER rising AS quantity_high
    FROM sums
    WINDOW rising AS (PARTITION BY market_id, group_kind, segment, income ORDER BY price)
),
sized AS (
    SELECT *, abs(quantity_high - quantity_low) / nullif(quantity_high + quantity_low, 0)
        * (price_high + price_low) / (price_high - price_low) AS response
    FROM steps
    WHERE price_high IS NOT NULL
)
SELECT * EXCLUDE (response), if(response <= 1e-9, 0, response) AS elasticity,
    CASE WHEN elasticity = 0 THEN 'perfectly_inelastic' WHEN abs(elasticity - 1) <= 1e-9 THEN 'unit'
        WHEN elasticity > 1 THEN 'elastic' WHEN elasticity < 1 THEN 'inelastic'
        END AS elasticity_class
FROM sized
