-- The landed posts, with their times as plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(landed_at)) AS landed_at,
    make_timestamp(epoch_us(created_utc)) AS created_utc
)
FROM posts
