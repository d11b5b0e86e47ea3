-- Each dated event's pushes on price and quantity, null where it shifts nothing.
SELECT shock_id, market_id, driver, occurred_at,
    ((year(occurred_at) - 2022) * 12 + month(occurred_at))::INT AS period_no,
    CASE curve WHEN 'demand' THEN shift WHEN 'supply' THEN -shift END AS price_push,
    nullif(shift, 0) AS quantity_push
FROM classify_shocks
JOIN (SELECT DISTINCT shock_id, driver, occurred_at FROM market_shocks) USING (shock_id)
WHERE occurred_at IS NOT NULL
