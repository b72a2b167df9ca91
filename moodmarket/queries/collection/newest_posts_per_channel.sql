SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, post_id)::INT AS position,
       post_id, text, created_utc
FROM {{first_posts}}
SEMI JOIN channels USING (subreddit)
QUALIFY position <= 500
