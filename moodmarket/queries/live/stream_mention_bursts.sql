WITH instants AS (
    SELECT symbol, created_utc, count(*) AS posted,
           created_utc > lag(created_utc) OVER (PARTITION BY symbol ORDER BY created_utc) + INTERVAL 30 MINUTE AS starts
    FROM {{scored_posts}}
    WHERE symbol != 'UNKNOWN'
    GROUP BY symbol, created_utc
)
SELECT symbol, min(created_utc) AS first_ts, max(created_utc) AS last_ts, sum(posted)::BIGINT AS post_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY created_utc) AS burst FROM instants)
GROUP BY symbol, burst
HAVING post_count >= 3
