WITH winners AS (
    FROM {{post_objects}}
    WHERE created_utc IS NOT NULL AND (record ->> 'upvotes') IS DISTINCT FROM 'hidden'
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY landed_at, created_utc, text NULLS LAST, keyword NULLS LAST
    ) = 1
), post_records AS (
    FROM winners WHERE text != '[removed]'
), candle_records AS (
    FROM {{read_candle_landing}} WHERE open > 0 AND close > 0
)
FROM {{fact_of_landed_records}}
