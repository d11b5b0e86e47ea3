WITH brackets AS (
    SELECT market_id, price, income, sum(quantity) / count(DISTINCT participant_id) AS demand
    FROM valid_points WHERE side = 'demand' AND income > 0 GROUP BY ALL
),
steps AS (
    SELECT market_id, price, income AS income_low, lead(income) OVER rising AS income_high,
        (lead(demand) OVER rising - demand) / nullif(lead(demand) OVER rising + demand, 0)
            / ((income_high - income) / (income_high + income)) AS response
    FROM brackets
    WINDOW rising AS (PARTITION BY market_id, price ORDER BY income)
)
SELECT * EXCLUDE (response), if(abs(response) <= 1e-9, 0, response) AS elasticity,
    CASE sign(elasticity) WHEN 1 THEN 'normal' WHEN -1 THEN 'inferior' WHEN 0 THEN 'neutral'
        END AS good_kind,
    elasticity < 1 - 1e-9 AS share_falls
FROM steps
WHERE income_high IS NOT NULL
