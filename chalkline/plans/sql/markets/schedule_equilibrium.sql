SELECT market_id, coalesce(eq_kind, 'none') AS eq_kind, eq_price, eq_quantity
FROM (SELECT DISTINCT market_id FROM valid_points)
LEFT JOIN (SELECT * FROM lowest_crossings WHERE with_entrants) USING (market_id)
