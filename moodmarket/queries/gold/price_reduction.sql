-- Open, close and change per symbol and `event_date` of the enclosing query's `kept_candles`.
SELECT symbol, event_date,
       first(open ORDER BY timestamp) FILTER (open IS NOT NULL) AS open_price,
       last(close ORDER BY timestamp) FILTER (close IS NOT NULL) AS close_price,
       {{rounded_change}} AS price_change_pct
FROM kept_candles
GROUP BY symbol, event_date
