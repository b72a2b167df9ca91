SELECT make_timestamp(epoch_us(fetched_at)) AS fetched_at, id AS post_id, title AS text,
       make_timestamp((created_utc * 1e6)::BIGINT) AS created_utc, subreddit
FROM listings
