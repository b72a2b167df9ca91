WITH counted AS (
    SELECT symbol, count(*) FILTER (net > 0 AND change > 0) AS a, count(*) FILTER (net > 0 AND change < 0) AS b,
           count(*) FILTER (net < 0 AND change > 0) AS c, count(*) FILTER (net < 0 AND change < 0) AS d
    FROM {{net_days}}
    WHERE net != 0 AND change != 0
    GROUP BY symbol
), tested AS (
    SELECT symbol, a, b, c, d, least(1, sum(exp(
               lgamma(a + b + 1) + lgamma(c + d + 1) + lgamma(a + c + 1) + lgamma(b + d + 1) - lgamma(a + b + c + d + 1)
               - lgamma(a + i + 1) - lgamma(b - i + 1) - lgamma(c - i + 1) - lgamma(d + i + 1)
           ))) AS p_value
    FROM (SELECT *, unnest(generate_series(0, least(b, c))) AS i FROM counted)
    GROUP BY symbol, a, b, c, d
), placed AS (
    SELECT *, row_number() OVER (ORDER BY p_value) AS place, count(*) OVER () AS tests FROM tested
)
SELECT symbol, a AS pos_up, b AS pos_down, c AS neg_up, d AS neg_down, p_value,
       least(1, min(p_value * tests / place) OVER (ORDER BY place DESC)) AS q_value
FROM placed
