SELECT symbol, event_date, total_mentions,
       coalesce(sum(total_mentions) OVER (
           PARTITION BY symbol ORDER BY event_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
       ), 0)::BIGINT AS prior_mentions,
       CASE sign(positive_mentions - negative_mentions)
           WHEN 1 THEN 'positive_day' WHEN -1 THEN 'negative_day' ELSE 'neutral_day' END AS sentiment_direction
FROM {{daily_sentiment}}
WHERE symbol != 'UNKNOWN'
QUALIFY event_date - min(event_date) OVER (PARTITION BY symbol) >= 7
    AND total_mentions >= 10 AND 7 * total_mentions >= 3 * prior_mentions
