SELECT * EXCLUDE (landed_at), 'CoinGecko' AS record_source
FROM {{landed_candles}}
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND open + high + low + close IS NULL
