WITH records AS (
    SELECT event_date, 'post' AS kind FROM {{first_posts}}
    UNION ALL
    SELECT event_date, 'candle' FROM {{first_candles}}
), spine AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date FROM records
)
SELECT event_date, count(*) FILTER (kind = 'post') AS posts, count(*) FILTER (kind = 'candle') AS candles,
       year(event_date)::INT AS year, month(event_date)::INT AS month, day(event_date)::INT AS day,
       monthname(event_date) AS month_name, dayname(event_date) AS weekday_name, isodow(event_date) > 5 AS is_weekend
FROM spine
LEFT JOIN records USING (event_date)
GROUP BY event_date
