SELECT market_id, coalesce(eq_kind, 'none') AS eq_kind, eq_price, eq_quantity,
    eq_price * eq_quantity AS revenue, coalesce(n_accepted, 0) AS n_valid,
    n_points - n_valid AS n_rejected
FROM (SELECT market_id, count(DISTINCT point_id) AS n_points FROM schedule_points GROUP BY ALL)
LEFT JOIN (SELECT market_id, count(*) AS n_accepted FROM valid_points GROUP BY ALL)
    USING (market_id)
LEFT JOIN schedule_equilibrium USING (market_id)
