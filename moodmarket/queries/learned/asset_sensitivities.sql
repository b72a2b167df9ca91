-- The points that the assets are clustered by.
SELECT symbol, corr(change, net) AS sentiment_corr, corr(change, market) AS market_corr
FROM {{factor_days}}
GROUP BY symbol
HAVING count(*) >= 10 AND least(count(DISTINCT change), count(DISTINCT net), count(DISTINCT market)) > 1
