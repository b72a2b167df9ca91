SELECT symbol, time_bucket(INTERVAL 6 HOUR, created_utc) - to_hours(back) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end, count(*) AS total_mentions,
       sum(sentiment_score)::BIGINT AS net_mentions
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {{scored_posts}})
WHERE symbol != 'UNKNOWN'
GROUP BY symbol, window_start
