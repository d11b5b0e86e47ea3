WITH entered AS (
    SELECT market_id, count(DISTINCT participant_id) AS n_entrants
    FROM valid_points WHERE side = 'demand' AND segment = 'entrant' GROUP BY ALL
)
SELECT market_id, n_entrants, earlier.eq_price AS old_price, earlier.eq_quantity AS old_quantity,
    later.eq_price AS new_price, later.eq_quantity AS new_quantity
FROM entered
LEFT JOIN (SELECT * FROM lowest_crossings WHERE NOT with_entrants) AS earlier USING (market_id)
LEFT JOIN (SELECT * FROM lowest_crossings WHERE with_entrants) AS later USING (market_id)
