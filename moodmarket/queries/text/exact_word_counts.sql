-- The exact counts that the frequent-word sketch estimates.
SELECT sentiment_label, word, count(*) AS uses, sum(count(*)) OVER (PARTITION BY sentiment_label) AS total_words
FROM (SELECT sentiment_label, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word FROM {{scored_posts}})
GROUP BY sentiment_label, word
