WITH moments AS (
    SELECT symbol, count(*) AS days, avg(change) AS mean_change, avg(market) AS mean_market, avg(net) AS mean_net,
           corr(change, market) AS r_market, corr(change, net) AS r_net, corr(market, net) AS r_both,
           CASE WHEN least(count(DISTINCT change), count(DISTINCT market), count(DISTINCT net)) > 1
                     AND 1 - r_both ^ 2 > 1e-12 THEN 1 - r_both ^ 2 END AS apart,
           (r_market - r_net * r_both) / apart * stddev(change) / stddev(market) AS market_beta,
           (r_net - r_market * r_both) / apart * stddev(change) / stddev(net) AS sentiment_beta
    FROM {{factor_days}}
    GROUP BY symbol
)
SELECT symbol, days, mean_change - market_beta * mean_market - sentiment_beta * mean_net AS intercept, market_beta,
       sentiment_beta, (r_market ^ 2 + r_net ^ 2 - 2 * r_market * r_net * r_both) / apart AS r_squared
FROM moments
WHERE days >= 10
