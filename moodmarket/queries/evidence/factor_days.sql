-- The tracked assets' usable days, with the mean change of the other tracked assets.
WITH tracked AS (FROM {{net_days}} SEMI JOIN assets USING (symbol) WHERE change IS NOT NULL)
SELECT own.symbol, own.event_date, own.change, own.net, avg(other.change::DECIMAL(18, 2)) AS market
FROM tracked own
JOIN tracked other ON other.event_date = own.event_date AND other.symbol != own.symbol
WHERE own.net IS NOT NULL
GROUP BY ALL
