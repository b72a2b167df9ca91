WITH delays AS (
    SELECT 'posts' AS feed, floor(epoch(landed_at - created_utc) / 86400)::BIGINT AS delay_days FROM {{first_posts}}
    UNION ALL
    SELECT 'prices', floor(epoch(landed_at - timestamp) / 86400)::BIGINT FROM {{first_candles}}
)
SELECT DISTINCT feed, delay_days, count(*) OVER (PARTITION BY feed, delay_days) AS records,
       cume_dist() OVER (PARTITION BY feed ORDER BY delay_days) AS complete_share
FROM delays
