SELECT market_id, price_low, price_high, price_low * quantity_low AS revenue_low,
    price_high * quantity_high AS revenue_high,
    if(abs(revenue_high - revenue_low) <= 1e-9 * greatest(revenue_low, revenue_high),
        0, revenue_high - revenue_low) AS revenue_change,
    CASE sign(revenue_change) WHEN 1 THEN 'raise' WHEN -1 THEN 'lower' ELSE 'hold' END AS advice
FROM schedule_steps
WHERE side = 'demand'
