WITH opens AS (FROM {{first_candles}} WHERE open > 0),
     asked AS (SELECT *, created_utc + INTERVAL 24 HOUR AS day_later FROM {{scored_posts}})
SELECT post_id, asked.symbol, sentiment_label,
       if(early.timestamp >= created_utc - INTERVAL 24 HOUR, early.open, NULL) AS price_at_post,
       if(late.timestamp >= created_utc, late.open, NULL) AS price_after_24h,
       (price_after_24h - price_at_post) / price_at_post * 100 AS return_pct
FROM asked
ASOF LEFT JOIN opens early ON early.symbol = asked.symbol AND created_utc >= early.timestamp
ASOF LEFT JOIN opens late ON late.symbol = asked.symbol AND day_later >= late.timestamp
