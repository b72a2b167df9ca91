WITH early_posts AS (FROM {{landed_posts}} WHERE landed_at < '2025-08-01'),
     early_candles AS (FROM {{landed_candles}} WHERE landed_at < '2025-08-01'),
     earlier AS (WITH posts AS (FROM early_posts), candles AS (FROM early_candles) FROM {{sentiment_price_fact}}),
     later AS {{sentiment_price_fact}}
SELECT later.*,
       CASE WHEN earlier.symbol IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM later
LEFT JOIN earlier ON earlier.symbol = later.symbol AND earlier.event_date = later.event_date
