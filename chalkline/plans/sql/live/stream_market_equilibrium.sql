SELECT *
FROM schedule_equilibrium
JOIN (SELECT market_id, max(submitted_at) AS last_submitted_at FROM valid_points GROUP BY ALL)
    USING (market_id)
