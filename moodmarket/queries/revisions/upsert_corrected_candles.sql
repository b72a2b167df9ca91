SELECT symbol, timestamp, open, high, low, close, arrival_id
FROM {{landed_candles}}
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND open + high + low + close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY arrival_id DESC) = 1
