SELECT post_id, text, created_utc, subreddit, keyword,
       CASE WHEN json_type(record, 'upvotes') LIKE '%BIGINT' THEN (record ->> 'upvotes')::BIGINT END AS upvotes,
       record ->> 'flair' AS flair,
       CASE WHEN json_type(record, 'pinned') = 'BOOLEAN' THEN (record ->> 'pinned')::BOOLEAN END AS pinned,
       'reddit' AS record_source
FROM {{post_objects}}
WHERE post_id IS NOT NULL AND created_utc IS NOT NULL
