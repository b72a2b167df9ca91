-- The fact from the enclosing query's `price_days` and `mention_days`.
SELECT symbol, event_date,
       coalesce(m.positive_mentions, 0) AS positive_mentions,
       coalesce(m.negative_mentions, 0) AS negative_mentions,
       coalesce(m.neutral_mentions, 0) AS neutral_mentions,
       coalesce(m.total_mentions, 0) AS total_mentions,
       open_price, close_price, price_change_pct,
       CASE sign(m.positive_mentions - m.negative_mentions)
           WHEN 1 THEN 'positive_day' WHEN -1 THEN 'negative_day' ELSE 'neutral_day' END AS sentiment_direction,
       CASE sign(price_change_pct)
           WHEN 1 THEN 'positive_day' WHEN -1 THEN 'negative_day' ELSE 'price_flat' END AS price_direction,
       (sentiment_direction = price_direction)::INT AS aligned_flag
FROM price_days
LEFT JOIN mention_days m USING (symbol, event_date)
WHERE event_date > DATE '2025-06-01'
