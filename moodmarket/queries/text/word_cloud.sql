SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, word)::INT AS position, word,
       count(*) AS post_count, count(*) / all_posts AS share
FROM {{content_words}}
JOIN (SELECT post_id, symbol, count(*) OVER (PARTITION BY symbol) AS all_posts FROM {{scored_posts}}) USING (post_id)
GROUP BY symbol, word, all_posts
QUALIFY position <= 50
