WITH placed AS (
    SELECT change_id, changes.market_id,
        if(low.price = high.price, 0, (new_price - low.price) / (high.price - low.price)) AS along,
        low.qd + (high.qd - low.qd) * along AS qd, low.qs + (high.qs - low.qs) * along AS qs
    FROM price_changes AS changes
    ASOF LEFT JOIN market_imbalance AS low
        ON low.market_id = changes.market_id AND new_price >= low.price
    ASOF LEFT JOIN market_imbalance AS high
        ON high.market_id = changes.market_id AND new_price <= high.price
)
SELECT change_id, market_id, qd, qs,
    CASE WHEN qd IS NULL THEN 'unknown' WHEN qs - qd > 1e-9 THEN 'surplus'
        WHEN qd - qs > 1e-9 THEN 'shortage' ELSE 'equilibrium' END AS balance
FROM placed
