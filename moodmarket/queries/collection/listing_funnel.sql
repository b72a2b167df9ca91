SELECT fetched_at, subreddit, listed AS listed_rows, listed - examined AS over_limit_rows,
       examined - coalesce(landed, 0) AS unmatched_rows, coalesce(landed, 0) AS landed_rows
FROM (SELECT fetched_at, subreddit, count(*) AS listed FROM {{filter_channels}} GROUP BY ALL)
JOIN (SELECT fetched_at, subreddit, count(*) AS examined FROM {{newest_per_channel}} GROUP BY ALL)
USING (fetched_at, subreddit)
LEFT JOIN (SELECT fetched_at, subreddit, count(*) AS landed FROM {{collect_posts}} GROUP BY ALL)
USING (fetched_at, subreddit)
