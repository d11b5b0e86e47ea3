-- Every two neighbouring prices of a market side with the signed midpoint elasticity between them.
WITH steps AS (
    SELECT market_id, side, price AS price_low, lead(price) OVER rising AS price_high,
        quantity AS quantity_low, lead(quantity) OVER rising AS quantity_high
    FROM side_schedules
    WINDOW rising AS (PARTITION BY market_id, side ORDER BY price)
)
SELECT *, (quantity_high - quantity_low) / nullif(quantity_high + quantity_low, 0)
    / ((price_high - price_low) / (price_high + price_low)) AS response
FROM steps
WHERE price_high IS NOT NULL
