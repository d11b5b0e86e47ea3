SELECT market_id, side, if(abs(sum(a)) <= 1e-9, 0, sum(a)) AS intercept,
    if(abs(sum(b)) <= 1e-9, 0, sum(b)) AS slope, count(*) AS n_curves
FROM usable_curves
GROUP BY ALL
