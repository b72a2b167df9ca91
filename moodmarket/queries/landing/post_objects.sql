SELECT landed_at, record_key AS post_id, record ->> 'text' AS text, event_time AS created_utc,
       record ->> 'subreddit' AS subreddit, record ->> 'keyword' AS keyword, record
FROM {{line_objects}}
WHERE feed = 'posts' AND record IS NOT NULL
