SELECT symbol, count(*) AS days, sum(aligned_flag)::BIGINT AS aligned_days, 100 * avg(aligned_flag) AS alignment_pct
FROM {{sentiment_price_fact}}
GROUP BY symbol
