WITH RECURSIVE chains AS (
    SELECT related_market_id AS origin_market_id, market_id, 1 AS hops, price_response AS push
    FROM usable_links
    UNION
    SELECT origin_market_id, links.market_id, hops + 1, push * price_response
    FROM chains JOIN usable_links AS links ON links.related_market_id = chains.market_id
    WHERE hops < 4
)
SELECT origin_market_id, market_id, hops,
    CASE sum(DISTINCT push) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'ambiguous' END
        AS price_effect
FROM chains
WHERE origin_market_id <> market_id
GROUP BY origin_market_id, market_id, hops
QUALIFY hops = min(hops) OVER (PARTITION BY origin_market_id, market_id)
