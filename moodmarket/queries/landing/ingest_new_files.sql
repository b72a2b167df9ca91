WITH passes AS (
    SELECT feed, unnest([1, 2, 3, 4]) AS pass_number FROM (VALUES ('posts'), ('prices')) feeds(feed)
), raw AS (
    SELECT feed, event_time,
           CASE WHEN landed_at >= '2025-07-01' THEN 2 WHEN landed_at >= '2025-06-01' THEN 1 ELSE 4 END AS pass_number
    FROM {{line_objects}}
    WHERE record_key IS NOT NULL AND event_time IS NOT NULL
)
SELECT feed, pass_number, count(event_time) AS rows_added, (sum(count(event_time)) OVER so_far)::BIGINT AS rows_total,
       max(max(event_time)) OVER so_far AS latest_event
FROM passes
LEFT JOIN raw USING (feed, pass_number)
GROUP BY feed, pass_number
WINDOW so_far AS (PARTITION BY feed ORDER BY pass_number)
