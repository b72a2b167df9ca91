SELECT fetched_at, symbol, timestamp, open, high, low, close
FROM {{decode_ohlc}}
JOIN assets USING (coin_id)
WHERE timestamp > fetched_at - INTERVAL 30 DAY AND timestamp <= fetched_at
