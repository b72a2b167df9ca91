WITH rated AS (
    SELECT post_id, text, lower(sentiment_label) = 'positive' AS liked
    FROM rated_posts
    WHERE text IS NOT NULL AND lower(sentiment_label) IN ('positive', 'negative')
)
SELECT word, count(*) FILTER (liked) AS positive_posts, count(*) FILTER (NOT liked) AS negative_posts,
       ln((positive_posts + 1) * (SELECT count(*) + 2 FROM rated WHERE NOT liked)
          / ((negative_posts + 1) * (SELECT count(*) + 2 FROM rated WHERE liked))) AS log_ratio,
       word IN (SELECT lower(term) FROM lexicon) AS in_lexicon
FROM (SELECT DISTINCT post_id, liked, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word FROM rated)
GROUP BY word
HAVING count(*) >= 5
