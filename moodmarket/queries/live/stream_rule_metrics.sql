WITH checks AS (
    SELECT landed_at,
           unnest(['non_null_text', 'non_empty_text', 'non_null_subreddit', 'non_null_keyword']) AS rule_name,
           unnest([text, nullif(replace(text, ' ', ''), ''), subreddit, keyword]) AS checked
    FROM {{first_posts}}
)
SELECT landed_at, rule_name, count(checked) AS passed, count(*) - count(checked) AS failed
FROM checks
GROUP BY ALL
