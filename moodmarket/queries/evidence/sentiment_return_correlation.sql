WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY net) AS by_net,
           row_number() OVER (PARTITION BY symbol ORDER BY change) AS by_change
    FROM {{net_days}}
    WHERE net IS NOT NULL AND change IS NOT NULL
), ranked AS (
    SELECT *, avg(by_net) OVER (PARTITION BY symbol, net) AS net_rank,
           avg(by_change) OVER (PARTITION BY symbol, change) AS change_rank
    FROM numbered
), measured AS (
    SELECT symbol, count(*) AS days, corr(net, change) AS pearson, corr(net_rank, change_rank) AS spearman,
           days >= 3 AND count(DISTINCT net) > 1 AND count(DISTINCT change) > 1 AS defined
    FROM ranked
    GROUP BY symbol
)
SELECT symbol, days, if(defined, pearson, NULL) AS pearson, if(defined, spearman, NULL) AS spearman
FROM measured
