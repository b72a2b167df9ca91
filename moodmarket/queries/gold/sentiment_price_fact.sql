WITH price_days AS {{daily_prices}}, mention_days AS {{daily_sentiment}}
FROM {{fact_join}}
