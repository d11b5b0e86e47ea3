WITH RECURSIVE ends AS (
    SELECT unnest([market_id, related_market_id]) AS near, link_kind,
        unnest([related_market_id, market_id]) AS far
    FROM market_links
),
reached AS (
    SELECT near AS market_id, near AS other FROM ends WHERE near IS NOT NULL
    UNION
    SELECT market_id, far
    FROM reached JOIN ends ON near = other
    WHERE link_kind = 'substitute' AND far IS NOT NULL
)
SELECT market_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY market_id
