SELECT symbol, grain, date_trunc(grain, timestamp)::DATE AS period_start, arg_min(open, timestamp) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close, count(*) AS candle_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {{first_candles}})
GROUP BY ALL
