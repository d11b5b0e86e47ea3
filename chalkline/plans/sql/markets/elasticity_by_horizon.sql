SELECT change_id, horizon_months,
    (later.price - base.price) / ((later.price + base.price) / 2) AS price_change,
    (later.quantity - base.quantity) / nullif((later.quantity + base.quantity) / 2, 0)
        AS quantity_change,
    abs(quantity_change / nullif(price_change, 0)) AS elasticity
FROM (SELECT *, unnest([1, 3, 6, 12]) AS horizon_months FROM price_changes) AS changes
LEFT JOIN valid_months AS base
    ON base.market_id = changes.market_id AND base.period_no = changes.period_no - 1
LEFT JOIN valid_months AS later ON later.market_id = changes.market_id
    AND later.period_no = changes.period_no - 1 + horizon_months
WHERE changes.period_no IS NOT NULL
