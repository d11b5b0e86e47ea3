WITH RECURSIVE moves AS (
    SELECT *, split_part(diagnosis, '_', 1) AS curve, if(diagnosis LIKE '%up', 1, -1) AS shift
    FROM diagnose_market_moves
    WHERE curve IN ('demand', 'supply')
),
explains AS (
    SELECT DISTINCT cause.market_id AS cause_id, effect.market_id, effect.period_no
    FROM usable_links AS link
    JOIN moves AS cause ON cause.market_id = link.related_market_id
    JOIN moves AS effect ON effect.market_id = link.market_id AND effect.period_no = cause.period_no
    WHERE effect.curve = if(link_kind = 'input', 'supply', 'demand')
        AND effect.shift = if(link_kind = 'substitute', 1, -1) * cause.price_move
),
-- No shortest chain has more links than its month has explained moves.
longest AS (SELECT period_no, count(DISTINCT market_id) AS most FROM explains GROUP BY ALL),
chains AS (
    SELECT market_id, period_no, 0 AS hops, shock_id, market_id AS origin_market_id
    FROM classify_shocks
    JOIN (SELECT DISTINCT shock_id, period_no FROM dated_pushes) USING (shock_id)
    JOIN moves USING (market_id, period_no, curve, shift)
    UNION
    SELECT explains.market_id, chains.period_no, hops + 1, shock_id, origin_market_id
    FROM chains
    JOIN explains ON cause_id = chains.market_id AND explains.period_no = chains.period_no
    JOIN longest ON longest.period_no = chains.period_no
    WHERE hops < most
)
SELECT market_id, period_no, diagnosis, hops, shock_id, origin_market_id
FROM moves LEFT JOIN chains USING (market_id, period_no)
QUALIFY row_number() OVER (PARTITION BY market_id, period_no ORDER BY hops, shock_id) = 1
