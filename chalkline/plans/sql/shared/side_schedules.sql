-- Each market side's total quantity by price.
SELECT market_id, side, price, sum(quantity) AS quantity
FROM valid_points
GROUP BY ALL
