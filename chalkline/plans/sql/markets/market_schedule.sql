SELECT market_id, price,
    sum(quantity) FILTER (side = 'demand') AS qd, sum(quantity) FILTER (side = 'supply') AS qs,
    count(DISTINCT participant_id) FILTER (side = 'demand') AS n_buyers,
    count(DISTINCT participant_id) FILTER (side = 'supply') AS n_sellers
FROM valid_points
GROUP BY ALL
