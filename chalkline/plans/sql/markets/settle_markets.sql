WITH grid AS (
    SELECT market_id, price FROM valid_points GROUP BY ALL HAVING count(DISTINCT side) = 2
),
cleared AS (
    SELECT market_id, eq_price, max(price) FILTER (price <= eq_price) AS low,
        min(price) FILTER (price >= eq_price) AS high
    FROM schedule_equilibrium JOIN grid USING (market_id)
    WHERE eq_price IS NOT NULL
    GROUP BY ALL
),
trades AS (
    SELECT market_id, participant_id, side, eq_price, max(income) AS income,
        sum(quantity * CASE WHEN price = eq_price THEN 1
            WHEN price = low THEN (high - eq_price) / (high - low)
            WHEN price = high THEN (eq_price - low) / (high - low) ELSE 0 END) AS quantity
    FROM valid_points JOIN cleared USING (market_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (income), eq_price * quantity AS amount,
    if(side = 'demand' AND income > 0, amount / income, NULL) AS budget_share
FROM trades
