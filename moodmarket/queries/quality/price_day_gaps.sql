SELECT symbol, lag(event_date) OVER (PARTITION BY symbol ORDER BY event_date) + 1 AS gap_start,
       event_date - 1 AS gap_end, (event_date - gap_start)::INT AS missing_days
FROM {{daily_prices}}
QUALIFY missing_days > 0
