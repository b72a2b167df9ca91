-- The exact numbers that the sketches estimate.
SELECT subreddit, date_trunc('week', created_utc)::DATE AS week_start, count(*) AS row_count,
       count(DISTINCT post_id) AS distinct_posts
FROM {{landed_posts}}
WHERE post_id IS NOT NULL AND subreddit IS NOT NULL AND created_utc IS NOT NULL
GROUP BY CUBE (subreddit, week_start)
