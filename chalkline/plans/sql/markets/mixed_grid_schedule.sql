WITH spans AS (
    SELECT *, lag(price, 1, 0) OVER rising AS price_below,
        lead(price, 1, 'infinity') OVER rising AS price_above
    FROM own_schedules
    WINDOW rising AS (PARTITION BY market_id, participant_id, side ORDER BY price)
),
totals AS (
    SELECT market_id, grid.price,
        sum(quantity) FILTER (
            side = 'demand' AND grid.price > price_below AND grid.price <= spans.price) AS qd,
        sum(quantity) FILTER (
            side = 'supply' AND grid.price >= spans.price AND grid.price < price_above) AS qs
    FROM market_schedule AS grid JOIN spans USING (market_id)
    GROUP BY ALL
)
SELECT market_id, price, if(qd > 1e-9, qd, 0) AS qd, if(qs > 1e-9, qs, 0) AS qs
FROM totals
