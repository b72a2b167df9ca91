SELECT symbol, event_date, if(sentiment_direction = 'positive_day', 'bullish_but_fell', 'bearish_but_rose') AS kind,
       positive_mentions - negative_mentions AS net_mentions, price_change_pct,
       abs(net_mentions * price_change_pct::DECIMAL(18, 2))::DOUBLE AS strength,
       row_number() OVER (PARTITION BY event_date ORDER BY strength DESC, symbol)::INT AS day_rank
FROM {{sentiment_price_fact}}
WHERE sentiment_direction != 'neutral_day' AND price_direction != 'price_flat' AND aligned_flag = 0
