WITH labeled_posts AS (
    SELECT n.symbol, event_date, sentiment_label, count(*) OVER (PARTITION BY post_id) > 1 AS shared
    FROM {{named_assets}} n
    JOIN {{scored_posts}} USING (post_id)
)
FROM {{mention_counting}}
JOIN (SELECT symbol, event_date, count(*) FILTER (shared) AS shared_mentions FROM labeled_posts GROUP BY ALL)
USING (symbol, event_date)
