SELECT * EXCLUDE (coin_id)
FROM {{sentiment_price_fact}}
LEFT JOIN assets USING (symbol)
LEFT JOIN {{calendar_days}} USING (event_date)
LEFT JOIN {{direction_labels}} USING (sentiment_direction)
