-- Each market's lowest crossing with and without its new buyers.
WITH grid AS (
    SELECT market_id, with_entrants, price, sum(quantity) FILTER (side = 'demand') AS qd,
        sum(quantity) FILTER (side = 'supply') AS qs, if(abs(qs - qd) <= 1e-9, 0, qs - qd) AS gap
    FROM (SELECT *, unnest([true, false]) AS with_entrants FROM valid_points)
    WHERE with_entrants OR side = 'supply' OR segment IS DISTINCT FROM 'entrant'
    GROUP BY market_id, with_entrants, price
    HAVING gap IS NOT NULL
),
steps AS (
    SELECT *, lead(price) OVER rising AS next_price, lead(qd) OVER rising AS next_qd,
        lead(gap) OVER rising AS next_gap
    FROM grid
    WINDOW rising AS (PARTITION BY market_id, with_entrants ORDER BY price)
)
SELECT market_id, with_entrants, if(gap = 0, 'exact', 'interpolated') AS eq_kind,
    if(gap = 0, price, price + (next_price - price) * gap / (gap - next_gap)) AS eq_price,
    if(gap = 0, qd, qd + (next_qd - qd) * gap / (gap - next_gap)) AS eq_quantity
FROM steps
WHERE gap = 0 OR gap * next_gap < 0
QUALIFY row_number() OVER (PARTITION BY market_id, with_entrants ORDER BY price) = 1
