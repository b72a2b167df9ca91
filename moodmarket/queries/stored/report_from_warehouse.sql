SELECT section, event_date, symbol, coin_name, total_mentions,
       CASE sign(positive_mentions - negative_mentions)
           WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'Neutral' END AS sentiment_label,
       price_change_pct, alignment_pct
FROM (
    SELECT 'surge' AS section, symbol, event_date FROM {{sentiment_surges}}
    UNION ALL SELECT 'divergence', symbol, event_date FROM {{sentiment_price_divergence}}
)
LEFT JOIN {{daily_sentiment}} USING (symbol, event_date)
LEFT JOIN {{daily_prices}} USING (symbol, event_date)
LEFT JOIN {{alignment_by_symbol}} USING (symbol)
LEFT JOIN assets USING (symbol)
UNION ALL BY NAME
SELECT 'alignment' AS section, event_date, total_mentions, alignment_pct FROM {{daily_alignment_summary}}
