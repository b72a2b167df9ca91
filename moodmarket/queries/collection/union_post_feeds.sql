SELECT 'landed' AS feed, post_id, text, created_utc, subreddit, keyword FROM {{landed_posts}}
UNION ALL
SELECT 'listing', post_id, text, created_utc, subreddit, NULL FROM {{normalize_listings}}
