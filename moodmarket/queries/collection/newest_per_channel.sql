SELECT *, row_number() OVER (
           PARTITION BY fetched_at, subreddit ORDER BY created_utc DESC NULLS LAST, post_id NULLS LAST, text NULLS LAST
       )::INT AS position
FROM {{filter_channels}}
QUALIFY position <= 500
