FROM {{normalize_listings}}
SEMI JOIN channels USING (subreddit)
