WITH fact AS {{sentiment_price_fact}}
SELECT today.symbol, today.event_date, count(*) AS days_7d, sum(recent.total_mentions)::BIGINT AS mentions_7d,
       sum(recent.positive_mentions - recent.negative_mentions) / nullif(mentions_7d, 0) AS net_7d,
       avg(recent.price_change_pct::DECIMAL(18, 2)) AS mean_change_7d,
       stddev_samp(recent.price_change_pct) AS volatility_7d, 100 * avg(recent.aligned_flag) AS alignment_pct_7d
FROM fact today
JOIN fact recent ON recent.symbol = today.symbol AND today.event_date - recent.event_date BETWEEN 0 AND 6
GROUP BY today.symbol, today.event_date
