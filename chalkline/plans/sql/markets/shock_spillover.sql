WITH sources AS (
    SELECT market_id AS related_market_id, period_no,
        unnest(CASE price_effect WHEN 'up' THEN [1] WHEN 'down' THEN [-1] ELSE [1, -1] END) AS push
    FROM net_shock_effect
    WHERE price_effect <> 'none'
)
SELECT market_id, period_no, count(DISTINCT (related_market_id, link_kind)) AS n_links,
    CASE sum(DISTINCT push * price_response) WHEN 1 THEN 'up' WHEN -1 THEN 'down'
        ELSE 'ambiguous' END AS price_effect,
    CASE sum(DISTINCT push * quantity_response) WHEN 1 THEN 'up' WHEN -1 THEN 'down'
        ELSE 'ambiguous' END AS quantity_effect
FROM usable_links JOIN sources USING (related_market_id)
GROUP BY ALL
