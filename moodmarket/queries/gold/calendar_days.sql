SELECT d::DATE AS event_date, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
       monthname(d) AS month_name, dayname(d) AS weekday_name, isodow(d) > 5 AS is_weekend
FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) days(d)
