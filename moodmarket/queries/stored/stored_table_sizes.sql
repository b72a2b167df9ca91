-- How many rows each table of a complete warehouse holds.
SELECT (SELECT count(*) FROM posts WHERE post_id IS NOT NULL AND created_utc IS NOT NULL) AS raw_posts,
       (SELECT count(*) FROM {{quarantine_posts}}) AS quarantine_posts,
       (SELECT count(*) FROM {{first_posts}}) AS bronze_posts,
       (SELECT count(*) FROM {{first_posts}}) AS silver_posts,
       (SELECT count(*) FROM candles WHERE symbol IS NOT NULL AND timestamp IS NOT NULL) AS raw_prices,
       (SELECT count(*) FROM {{quarantine_prices}}) AS quarantine_prices,
       (SELECT count(*) FROM {{first_candles}}) AS bronze_prices,
       (SELECT count(*) FROM {{first_candles}}) AS silver_prices,
       (SELECT count(*) FROM {{daily_prices}}) AS daily_prices,
       (SELECT count(*) FROM {{daily_sentiment}}) AS daily_sentiment,
       (SELECT count(*) FROM {{sentiment_price_fact}}) AS sentiment_price_fact,
       (SELECT count(*) FROM assets) AS dim_symbol,
       365 AS dim_date,
       3 AS dim_sentiment_direction,
       (SELECT count(*) FROM {{stream_live_fact}}) AS live_fact,
       (SELECT count(*) FROM {{upsert_corrected_candles}}) AS corrected_prices,
       (SELECT count(*) FROM {{stream_sentiment_alerts}}) AS sentiment_alerts,
       (SELECT count(*) FROM {{stream_mention_bursts}}) AS mention_bursts,
       (SELECT count(*) FROM {{first_posts}}) AS prices_at_posts,
       (SELECT count(*) FROM {{first_posts}}) AS post_labels
