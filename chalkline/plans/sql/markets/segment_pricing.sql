WITH revenues AS (
    SELECT market_id, coalesce(segment, 'unknown') AS segment, price,
        price * sum(quantity) AS revenue
    FROM valid_points
    WHERE side = 'demand'
    GROUP BY market_id, price, ROLLUP (coalesce(segment, 'unknown'))
),
best AS (
    SELECT market_id, segment, min(price) AS price, arg_min(revenue, price) AS revenue
    FROM (SELECT * FROM revenues
        QUALIFY revenue >= (1 - 1e-9) * max(revenue) OVER (PARTITION BY market_id, segment))
    GROUP BY ALL
)
SELECT own.market_id, own.segment, own.price AS segment_price, own.revenue AS segment_revenue,
    market.price AS market_price, coalesce(there.revenue, 0) AS revenue_at_market_price
FROM best AS own
JOIN best AS market ON market.market_id = own.market_id AND market.segment IS NULL
LEFT JOIN revenues AS there
    ON there.market_id = own.market_id AND there.segment = own.segment
        AND there.price = market.price
WHERE own.segment IS NOT NULL
