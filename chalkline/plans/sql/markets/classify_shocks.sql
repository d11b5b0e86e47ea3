WITH rules(driver, curve, shift) AS (VALUES
    ('income_normal', 'demand', 1), ('income_inferior', 'demand', -1),
    ('substitute_price', 'demand', 1), ('complement_price', 'demand', -1), ('taste', 'demand', 1),
    ('expected_price', 'demand', 1), ('expected_income', 'demand', 1), ('buyers', 'demand', 1),
    ('input_price', 'supply', -1), ('technology', 'supply', 1), ('expected_price', 'supply', -1),
    ('sellers', 'supply', 1), ('own_price', 'none', 0)
)
SELECT DISTINCT shock_id, coalesce(curve, 'unknown') AS curve, market_id, shift * direction AS shift
FROM market_shocks AS shocks
LEFT JOIN rules ON rules.driver = shocks.driver AND direction IN (1, -1)
