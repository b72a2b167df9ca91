-- Each post with each distinct word of its title.
SELECT DISTINCT post_id, event_date, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word
FROM {{first_posts}}
