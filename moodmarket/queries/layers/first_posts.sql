-- The first sound arrival of each post.
SELECT *, created_utc::DATE AS event_date
FROM {{landed_posts}}
WHERE post_id IS NOT NULL AND created_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrival_id) = 1
