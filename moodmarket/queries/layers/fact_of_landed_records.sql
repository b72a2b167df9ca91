-- The fact from the enclosing query's `post_records` and `candle_records`, where the earliest run wins.
WITH kept_posts AS (
    SELECT *, created_utc::DATE AS event_date
    FROM post_records
    WHERE post_id IS NOT NULL AND created_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY landed_at, created_utc, text NULLS LAST, keyword NULLS LAST
    ) = 1
), kept_candles AS (
    SELECT *, timestamp::DATE AS event_date
    FROM candle_records
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY landed_at, open NULLS LAST, close NULLS LAST) = 1
), labeled_posts AS {{scoring}}, mention_days AS {{mention_counting}}, price_days AS {{price_reduction}}
FROM {{fact_join}}
