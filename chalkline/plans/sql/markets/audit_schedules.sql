WITH steps AS (
    SELECT *, if(side = 'demand', -1, 1) * (
        quantity - lag(quantity) OVER (PARTITION BY market_id, participant_id, side ORDER BY price)
    ) AS lawful_change
    FROM own_schedules
)
SELECT market_id, participant_id, side, count(*) FILTER (lawful_change > 1e-9) AS n_obeying,
    count(*) FILTER (lawful_change < -1e-9) AS n_breaking,
    count(*) FILTER (abs(lawful_change) <= 1e-9) AS n_vertical,
    CASE WHEN count(*) = 1 THEN 'single_price' WHEN n_breaking > 0 THEN 'breaks'
        WHEN n_vertical = count(*) - 1 THEN 'vertical' ELSE 'obeys' END AS verdict
FROM steps
GROUP BY market_id, participant_id, side
