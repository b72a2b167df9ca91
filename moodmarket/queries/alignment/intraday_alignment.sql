WITH kept_candles AS (SELECT * REPLACE (time_bucket(INTERVAL 4 HOUR, timestamp) AS event_date) FROM {{first_candles}}),
     labeled_posts AS (SELECT * REPLACE (time_bucket(INTERVAL 4 HOUR, created_utc) AS event_date) FROM {{scored_posts}})
SELECT symbol, event_date AS period_start, coalesce(m.positive_mentions, 0) AS positive_mentions,
       coalesce(m.negative_mentions, 0) AS negative_mentions, coalesce(m.total_mentions, 0) AS total_mentions,
       price_change_pct,
       if((m.positive_mentions - m.negative_mentions) * price_change_pct > 0, 1, 0) AS aligned_flag
FROM {{price_reduction}}
LEFT JOIN {{mention_counting}} m USING (symbol, event_date)
