SELECT symbol, lookback, count(*) AS candle_count, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       arg_min(open, timestamp) AS open_price, arg_max(close, timestamp) AS close_price
FROM (SELECT *, unnest(['1', '7', '14', '30', '90', '180', '365', 'max']) AS lookback FROM {{first_candles}})
WHERE timestamp <= '2025-08-15'
  AND (lookback = 'max' OR timestamp > TIMESTAMP '2025-08-15' - to_days(try_cast(lookback AS INT)))
GROUP BY ALL
