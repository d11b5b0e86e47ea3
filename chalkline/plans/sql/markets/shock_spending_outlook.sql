WITH sources AS (
    SELECT market_id AS related_market_id, period_no,
        unnest(CASE price_effect WHEN 'up' THEN [1] WHEN 'down' THEN [-1] ELSE [1, -1] END) AS push
    FROM net_shock_effect
    WHERE price_effect <> 'none'
), shifts AS (
    SELECT market_id, period_no, price_push = quantity_push AS of_demand, quantity_push AS shift
    FROM dated_pushes
    WHERE quantity_push IS NOT NULL
    UNION
    SELECT market_id, period_no, link_kind <> 'input', push * quantity_response
    FROM usable_links JOIN sources USING (related_market_id)
), classes AS (
    SELECT market_id, elasticity_class
    FROM demand_elasticity JOIN schedule_equilibrium USING (market_id)
    WHERE price_low <= eq_price + 1e-9
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY price_low DESC) = 1
), pushes AS (
    SELECT market_id, period_no, elasticity_class,
        unnest(CASE WHEN of_demand OR elasticity_class = 'elastic' THEN [shift]
            WHEN elasticity_class IS NULL THEN [1, -1]
            WHEN elasticity_class = 'unit' THEN [NULL]
            ELSE [-shift] END) AS push
    FROM shifts LEFT JOIN classes USING (market_id)
)
SELECT market_id, period_no, elasticity_class,
    CASE sum(DISTINCT push) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'ambiguous'
        ELSE 'none' END AS spending_effect
FROM pushes
GROUP BY ALL
