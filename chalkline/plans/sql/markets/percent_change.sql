SELECT later.market_id, later.period_no, earlier.period_no AS previous_period,
    (later.price - earlier.price) / earlier.price AS price_simple,
    (later.price - earlier.price) / ((later.price + earlier.price) / 2) AS price_midpoint,
    (later.quantity - earlier.quantity) / nullif(earlier.quantity, 0) AS quantity_simple,
    (later.quantity - earlier.quantity) / nullif((later.quantity + earlier.quantity) / 2, 0)
        AS quantity_midpoint
FROM valid_months AS later
ASOF JOIN valid_months AS earlier
    ON later.market_id = earlier.market_id AND later.period_no > earlier.period_no
