WITH fact AS {{sentiment_price_fact}}, trades AS (
    SELECT today.symbol, today.event_date, today.price_change_pct::DECIMAL(18, 2) AS change,
           CASE yesterday.sentiment_direction WHEN 'positive_day' THEN 1 WHEN 'negative_day' THEN -1 ELSE 0 END AS side,
           sum(side * change) OVER (PARTITION BY today.symbol ORDER BY today.event_date) AS balance
    FROM fact today
    LEFT JOIN fact yesterday ON yesterday.symbol = today.symbol AND yesterday.event_date = today.event_date - 1
    WHERE today.price_change_pct IS NOT NULL
)
SELECT symbol, count(*) AS days, count(*) FILTER (side != 0) AS active_days,
       count(*) FILTER (side * change > 0) AS winning_days, sum(side * change)::DOUBLE AS strategy_pct,
       sum(change)::DOUBLE AS always_long_pct, max(greatest(peak, 0) - balance)::DOUBLE AS max_drawdown_pct
FROM (SELECT *, max(balance) OVER (PARTITION BY symbol ORDER BY event_date) AS peak FROM trades)
GROUP BY symbol
