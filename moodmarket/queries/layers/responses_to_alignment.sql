WITH post_records AS (SELECT *, fetched_at AS landed_at FROM {{collect_posts}}),
     candle_records AS (SELECT *, fetched_at AS landed_at FROM {{collect_prices}})
SELECT symbol, coin_name, count(*) AS days, sum(total_mentions)::BIGINT AS total_mentions,
       sum(aligned_flag)::BIGINT AS aligned_days, 100 * avg(aligned_flag) AS alignment_pct
FROM {{fact_of_landed_records}}
LEFT JOIN assets USING (symbol)
GROUP BY ALL
