WITH classified AS (
    SELECT fetched_at, symbol,
           CASE WHEN len(entries) > 0 THEN NULL
                WHEN len(entries) = 0 THEN 'empty'
                WHEN status = 200 THEN 'unreadable'
                WHEN status = 429 THEN 'rate_limited'
                WHEN status IS NULL THEN 'timeout'
                ELSE 'http_error' END AS cause
    FROM {{response_entries}}
    JOIN assets USING (coin_id)
)
SELECT fetched_at, symbol, count(*) AS attempts, count(cause) AS failures,
       string_agg(DISTINCT cause, ', ' ORDER BY cause) AS causes, attempts > failures AS delivered
FROM classified
GROUP BY fetched_at, symbol
HAVING failures > 0
