SELECT event_date, count(*) AS symbols, count(*) FILTER (total_mentions > 0) AS discussed_symbols,
       sum(aligned_flag)::BIGINT AS aligned_symbols,
       count(*) FILTER (
           sentiment_direction != 'neutral_day' AND price_direction != 'price_flat' AND aligned_flag = 0
       ) AS opposed_symbols,
       100 * avg(aligned_flag) AS alignment_pct, sum(total_mentions)::BIGINT AS total_mentions,
       first(symbol ORDER BY total_mentions DESC, symbol) FILTER (total_mentions > 0) AS top_symbol
FROM {{sentiment_price_fact}}
GROUP BY event_date
