WITH landed AS (
    SELECT 'posts' AS feed, landed_at, created_utc AS event_time, post_id IS NULL OR created_utc IS NULL AS dropped,
           arrival_id IN (SELECT arrival_id FROM {{first_posts}}) AS is_new,
           arrival_id IN (SELECT arrival_id FROM {{quarantine_posts}}) AS quarantined
    FROM {{landed_posts}}
    UNION ALL
    SELECT 'prices', landed_at, timestamp, symbol IS NULL OR timestamp IS NULL,
           arrival_id IN (SELECT arrival_id FROM {{first_candles}}),
           arrival_id IN (SELECT arrival_id FROM {{quarantine_prices}})
    FROM {{landed_candles}}
)
SELECT feed, landed_at, count(*) AS landed_rows, count(*) FILTER (dropped) AS dropped_rows,
       count(*) FILTER (is_new) AS new_rows, count(*) FILTER (NOT dropped AND NOT is_new) AS repeated_rows,
       count(*) FILTER (is_new AND landed_at > event_time + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (quarantined) AS quarantined_rows
FROM landed
GROUP BY feed, landed_at
