SELECT * EXCLUDE (landed_at), 'reddit' AS record_source
FROM {{landed_posts}}
WHERE post_id IS NOT NULL AND created_utc IS NOT NULL
  AND (regexp_full_match(coalesce(text, ''), ' *') OR subreddit || keyword IS NULL)
