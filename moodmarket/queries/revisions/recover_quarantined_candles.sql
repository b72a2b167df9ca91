SELECT symbol, timestamp, open, high, low, close, open + high + low + close IS NOT NULL AS recovered,
       if(recovered, arrival_id, NULL) AS donor_arrival_id
FROM {{landed_candles}}
SEMI JOIN (FROM {{first_candles}} WHERE open + high + low + close IS NULL) USING (symbol, timestamp)
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY recovered DESC, arrival_id) = 1
