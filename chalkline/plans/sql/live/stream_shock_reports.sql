SELECT shock_id, events.period_no, report_id, price, quantity
FROM dated_pushes AS events
LEFT JOIN (SELECT * FROM market_observations WHERE price > 0 AND quantity >= 0) AS reports
    ON reports.market_id = events.market_id AND reports.period_no = events.period_no
    AND reported_at BETWEEN occurred_at AND occurred_at + INTERVAL 45 DAY
QUALIFY row_number() OVER (PARTITION BY shock_id ORDER BY reported_at, report_id) = 1
