-- Each participant's quantity by price.
SELECT market_id, participant_id, side, price, sum(quantity) AS quantity
FROM valid_points
GROUP BY ALL
