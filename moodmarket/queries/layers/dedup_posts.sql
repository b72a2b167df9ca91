SELECT post_id, text, created_utc AS created_ts, subreddit, keyword, 'reddit' AS record_source,
       event_date AS event_date_reddit
FROM {{first_posts}}
