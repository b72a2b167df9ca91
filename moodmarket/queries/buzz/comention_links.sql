-- The number of posts that name each two assets.
WITH named AS {{named_assets}}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS posts
FROM named a
JOIN named b ON a.post_id = b.post_id AND a.symbol < b.symbol
GROUP BY ALL
