WITH kept_candles AS (
    FROM {{first_candles}} QUALIFY row_number() OVER (PARTITION BY symbol, event_date ORDER BY timestamp) = 1
)
FROM {{price_reduction}}
