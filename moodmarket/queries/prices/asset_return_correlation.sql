WITH tracked AS (
    SELECT symbol, event_date, price_change_pct AS change
    FROM {{daily_prices}}
    SEMI JOIN assets USING (symbol)
    WHERE change IS NOT NULL
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       if(least(count(DISTINCT a.change), count(DISTINCT b.change)) > 1, corr(a.change, b.change), NULL) AS correlation
FROM tracked a
JOIN tracked b ON a.event_date = b.event_date AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 20
