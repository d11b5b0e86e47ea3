SELECT market_id, period_no, price, quantity
FROM stream_observation_upsert
