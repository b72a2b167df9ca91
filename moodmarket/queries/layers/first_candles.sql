-- The first sound arrival of each candle.
SELECT *, timestamp::DATE AS event_date
FROM {{landed_candles}}
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY arrival_id) = 1
