SELECT DISTINCT links.market_id, related_market_id, own.period_no,
    own.quantity_midpoint / nullif(related.price_midpoint, 0) AS elasticity,
    CASE sign(elasticity) WHEN 1 THEN 'substitutes' WHEN -1 THEN 'complements'
        WHEN 0 THEN 'unrelated' END AS pair_kind
FROM market_links AS links
JOIN monthly_changes AS own ON own.market_id = links.market_id
JOIN monthly_changes AS related
    ON related.market_id = related_market_id AND related.period_no = own.period_no
WHERE links.market_id <> related_market_id
