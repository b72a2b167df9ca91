SELECT sentiment_direction, (price.event_date - surge.event_date)::INT AS offset_days, count(*) AS event_count,
       count(*) FILTER (price_change_pct > 0) AS up_count, avg(price_change_pct::DECIMAL(18, 2)) AS mean_change_pct,
       median(price_change_pct) AS median_change_pct
FROM {{sentiment_surges}} surge
JOIN {{daily_prices}} price ON price.symbol = surge.symbol AND abs(price.event_date - surge.event_date) <= 3
WHERE price_change_pct IS NOT NULL
GROUP BY ALL
