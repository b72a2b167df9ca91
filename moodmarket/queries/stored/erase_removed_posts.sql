WITH sound AS (FROM {{landed_posts}} WHERE post_id IS NOT NULL AND created_utc IS NOT NULL),
     remaining AS (FROM sound WHERE post_id NOT IN (SELECT post_id FROM sound WHERE text = '[removed]')),
     delivered AS (
         SELECT * REPLACE (row_number() OVER (ORDER BY landed_at >= '2025-08-01', arrival_id) AS arrival_id)
         FROM remaining
     ),
     stored AS (
         SELECT coalesce(k.symbol, 'UNKNOWN') AS symbol, p.created_utc::DATE AS event_date, count(*) AS raw_rows,
                count(q.arrival_id) AS quarantined_rows
         FROM remaining p
         LEFT JOIN asset_keywords k ON k.keyword = lower(p.keyword)
         LEFT JOIN {{quarantine_posts}} q ON q.arrival_id = p.arrival_id
         GROUP BY ALL
     )
SELECT stored.*, coalesce(total_mentions, 0) AS bronze_rows, coalesce(total_mentions, 0) AS silver_rows,
       coalesce(positive_mentions, 0) AS positive_mentions, coalesce(negative_mentions, 0) AS negative_mentions,
       coalesce(neutral_mentions, 0) AS neutral_mentions, coalesce(total_mentions, 0) AS total_mentions
FROM stored
LEFT JOIN (WITH posts AS (FROM delivered) FROM {{daily_sentiment}}) USING (symbol, event_date)
