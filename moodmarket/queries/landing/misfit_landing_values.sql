-- The test tables drift in two ways only: times that are no times, and upvotes that are no whole numbers.
SELECT feed, line_id, landed_at, if(feed = 'posts', 'created_utc', 'timestamp') AS column_name,
       'timestamp' AS data_type, time_text AS value
FROM {{line_objects}}
WHERE time_text IS NOT NULL AND event_time IS NULL
UNION ALL
SELECT feed, line_id, landed_at, 'upvotes', 'bigint', record ->> 'upvotes'
FROM {{line_objects}}
WHERE json_type(record, 'upvotes') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
