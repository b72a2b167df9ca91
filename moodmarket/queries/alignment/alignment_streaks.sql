WITH aligned AS (
    SELECT *, lag(event_date) OVER (PARTITION BY symbol ORDER BY event_date) IS DISTINCT FROM event_date - 1 AS starts
    FROM {{sentiment_price_fact}}
    WHERE aligned_flag = 1
), marked AS (
    SELECT *, max(event_date) FILTER (starts) OVER (PARTITION BY symbol ORDER BY event_date) AS start_date FROM aligned
)
SELECT symbol, start_date, max(event_date) AS end_date, count(*) AS days,
       count(*) FILTER (price_direction = 'positive_day') AS positive_days,
       sum(total_mentions)::BIGINT AS total_mentions
FROM marked
GROUP BY symbol, start_date
HAVING count(*) >= 2
