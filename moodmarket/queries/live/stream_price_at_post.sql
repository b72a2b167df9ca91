SELECT post_id, p.symbol, created_utc, if(timestamp >= created_utc - INTERVAL 4 HOUR, timestamp, NULL) AS candle_ts,
       if(candle_ts IS NULL, NULL, open) AS price
FROM {{scored_posts}} p
ASOF LEFT JOIN (FROM {{first_candles}} WHERE open IS NOT NULL) c ON c.symbol = p.symbol AND created_utc >= timestamp
