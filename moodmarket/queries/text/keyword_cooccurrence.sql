WITH held AS (
    SELECT post_id, word, count(*) OVER (PARTITION BY word) AS holders
    FROM {{post_words}}
    WHERE word IN (SELECT keyword FROM asset_keywords)
)
SELECT a.word AS keyword_a, b.word AS keyword_b, count(*) AS pair_posts, a.holders AS posts_a, b.holders AS posts_b,
       count(*) * (SELECT count(*) FROM {{first_posts}}) / (a.holders * b.holders) AS lift
FROM held a
JOIN held b ON a.post_id = b.post_id AND a.word < b.word
GROUP BY a.word, b.word, a.holders, b.holders
