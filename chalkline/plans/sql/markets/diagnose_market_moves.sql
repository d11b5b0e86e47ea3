SELECT market_id, period_no, sign(price_midpoint)::INT AS price_move,
    coalesce(sign(quantity_midpoint), 0)::INT AS quantity_move,
    CASE [price_move, quantity_move] WHEN [1, 1] THEN 'demand_up' WHEN [-1, -1] THEN 'demand_down'
        WHEN [1, -1] THEN 'supply_down' WHEN [-1, 1] THEN 'supply_up' WHEN [0, 0] THEN 'unchanged'
        ELSE 'undetermined' END AS diagnosis
FROM monthly_changes
