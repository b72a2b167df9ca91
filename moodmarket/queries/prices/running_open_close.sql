SELECT symbol, timestamp, event_date, first_value(open IGNORE NULLS) OVER so_far AS open_price,
       last_value(close IGNORE NULLS) OVER so_far AS close_price
FROM {{first_candles}}
WINDOW so_far AS (PARTITION BY symbol, event_date ORDER BY timestamp)
