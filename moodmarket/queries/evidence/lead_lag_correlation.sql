WITH fact AS {{net_days}}
SELECT mood.symbol, (price.event_date - mood.event_date)::INT AS lag_days, count(*) AS pairs,
       CASE WHEN pairs >= 3 AND count(DISTINCT mood.net) > 1 AND count(DISTINCT price.change) > 1
            THEN corr(mood.net, price.change) END AS correlation
FROM fact mood
JOIN fact price ON price.symbol = mood.symbol AND abs(price.event_date - mood.event_date) <= 7
WHERE mood.net IS NOT NULL AND price.change IS NOT NULL
GROUP BY mood.symbol, lag_days
