-- The landed candles, with their times as plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(landed_at)) AS landed_at,
    make_timestamp(epoch_us(timestamp)) AS timestamp
)
FROM candles
