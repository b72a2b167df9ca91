-- All returns of each symbol in ascending order, in which an estimated quantile's rank can be looked up.
SELECT symbol, list_sort(list((close - open) / open * 100)) AS return_pcts
FROM {{first_candles}}
WHERE open > 0 AND close IS NOT NULL
GROUP BY symbol
