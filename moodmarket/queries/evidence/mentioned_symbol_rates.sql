-- The days and alignment rate of each symbol that the bootstrap resamples.
SELECT symbol, count(*) AS days, avg(aligned_flag) AS rate
FROM {{sentiment_price_fact}}
GROUP BY symbol
HAVING sum(total_mentions) > 0
ORDER BY symbol
