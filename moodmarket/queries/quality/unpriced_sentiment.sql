WITH priced AS {{daily_prices}}
SELECT symbol, event_date, total_mentions,
       CASE WHEN symbol = 'UNKNOWN' THEN 'unknown_symbol'
            WHEN symbol IN (SELECT symbol FROM priced) THEN 'missing_day'
            ELSE 'never_priced' END AS reason
FROM {{daily_sentiment}}
ANTI JOIN priced USING (symbol, event_date)
WHERE event_date > DATE '2025-06-01'
