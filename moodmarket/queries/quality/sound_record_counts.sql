-- How many landed records of each feed meet the critical rules.
SELECT (SELECT count(*) FROM posts WHERE post_id IS NOT NULL AND created_utc IS NOT NULL) AS sound_posts,
       (SELECT count(*) FROM candles WHERE symbol IS NOT NULL AND timestamp IS NOT NULL) AS sound_candles
