WITH moods AS (
    SELECT symbol, event_date, positive_mentions - negative_mentions AS net
    FROM {{daily_sentiment}}
    WHERE symbol != 'UNKNOWN'
)
SELECT today.symbol, today.event_date, today.net AS net_mentions, avg(past.net) AS baseline_mean,
       stddev_samp(past.net) AS baseline_stddev, (today.net - baseline_mean) / baseline_stddev AS z_score
FROM moods today
JOIN moods past ON past.symbol = today.symbol AND today.event_date - past.event_date BETWEEN 1 AND 14
GROUP BY today.symbol, today.event_date, today.net
HAVING count(*) >= 7 AND count(DISTINCT past.net) > 1 AND abs(round(z_score, 6)) >= 3
