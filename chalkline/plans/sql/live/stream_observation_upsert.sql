SELECT market_id, period_no, report_id, price, quantity, price * quantity AS revenue,
    count(*) OVER reports AS n_reports
FROM (SELECT DISTINCT * FROM market_observations)
WINDOW reports AS (PARTITION BY market_id, period_no)
QUALIFY row_number() OVER (reports ORDER BY reported_at DESC, report_id DESC) = 1
    AND price > 0 AND quantity >= 0
