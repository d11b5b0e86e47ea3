SELECT curve_id, price, market_id, side,
    if(abs(a + b * price) <= 1e-9, 0, a + b * price) AS quantity
FROM usable_curves
JOIN (SELECT DISTINCT market_id, price FROM schedule_points WHERE price > 0) USING (market_id)
