WITH kept_candles AS {{first_candles}}
FROM {{price_reduction}}
