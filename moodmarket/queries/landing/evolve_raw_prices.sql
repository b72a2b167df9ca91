WITH raw AS (
    SELECT symbol, timestamp, open, high, low, close, (record ->> 'volume')::DOUBLE AS volume,
           record ->> 'venue' AS venue, 'CoinGecko' AS record_source
    FROM {{candle_objects}}
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
)
SELECT 'raw' AS layer, * FROM raw
UNION ALL
SELECT 'quarantine', * FROM raw WHERE open + high + low + close IS NULL
