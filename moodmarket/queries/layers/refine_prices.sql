SELECT symbol, open, high, low, close, timestamp, 'CoinGecko' AS record_source
FROM {{first_candles}}
