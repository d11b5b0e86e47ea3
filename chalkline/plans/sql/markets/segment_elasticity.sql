WITH schedules AS (
    SELECT market_id, coalesce(segment, 'unknown') AS segment, participant_id, price,
        sum(quantity) AS quantity
    FROM valid_points WHERE side = 'demand' GROUP BY ALL
),
buyers AS (
    SELECT market_id, segment, arg_min(quantity, price) AS cheap, arg_max(quantity, price) AS dear,
        abs(dear - cheap) / (dear + cheap) * (max(price) + min(price)) / (max(price) - min(price))
            AS elasticity
    FROM schedules
    GROUP BY market_id, segment, participant_id
    HAVING count(*) > 1 AND dear + cheap > 0
)
SELECT market_id, segment, count(*) AS n_buyers,
    count(*) FILTER (elasticity <= 1e-9) AS n_fixed_quantity,
    count(*) FILTER (abs(elasticity - 1) <= 1e-9) AS n_fixed_spending,
    count(*) FILTER (elasticity > 1 + 1e-9) AS n_elastic, median(elasticity) AS median_elasticity
FROM buyers
GROUP BY ALL
