WITH kept_candles AS (
    SELECT *, timestamp::DATE AS event_date
    FROM {{landed_candles}}
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY arrival_id DESC) = 1
)
SELECT symbol, event_date, published.price_change_pct AS published_pct, corrected.price_change_pct AS corrected_pct,
       sign(coalesce(published_pct, 0)) != sign(coalesce(corrected_pct, 0)) AS direction_changed
FROM {{daily_prices}} published
JOIN {{price_reduction}} corrected USING (symbol, event_date)
WHERE published_pct IS DISTINCT FROM corrected_pct
