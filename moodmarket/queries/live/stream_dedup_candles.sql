SELECT symbol, timestamp,
       CASE WHEN landed_at < '2025-07-01' THEN 1 WHEN landed_at < '2025-08-01' THEN 2 ELSE 3 END AS delivery,
       arrival_id, open, high, low, close
FROM {{landed_candles}}
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY delivery, arrival_id) = 1
