SELECT *, row_number() OVER (ORDER BY event_date)::INT AS position
FROM {{sentiment_price_fact}}
WHERE symbol = 'BTC'
