WITH fits AS (
    SELECT market_id, side, count(*) AS n_prices, max(quantity) - min(quantity) <= 1e-9 AS is_flat,
        if(is_flat, 0, covar_pop(quantity, price) / var_pop(price)) AS slope,
        avg(quantity) - slope * avg(price) AS intercept,
        if(is_flat, NULL, corr(quantity, price) ** 2) AS r_squared
    FROM side_schedules
    GROUP BY market_id, side
    HAVING count(*) >= 2
)
SELECT market_id, side, n_prices, if(abs(intercept) <= 1e-9, 0, intercept) AS intercept,
    if(abs(slope) <= 1e-9, 0, slope) AS slope, if(r_squared <= 1e-9, 0, r_squared) AS r_squared
FROM fits
