WITH kept_posts AS (SELECT text, keyword, lower(sentiment_label) AS rated FROM rated_posts), grid AS (
    SELECT rated_label, unnest(['positive', 'negative', 'neutral']) AS lexicon_label
    FROM (SELECT unnest(['positive', 'negative', 'neutral', 'mixed']) AS rated_label)
)
SELECT rated_label, lexicon_label, count(text) AS post_count,
       count(text) / nullif(sum(count(text)) OVER (PARTITION BY rated_label), 0) AS share_of_rated,
       count(text) / nullif(sum(count(text)) OVER (PARTITION BY lexicon_label), 0) AS share_of_predicted
FROM grid
LEFT JOIN {{scoring}} ON rated = rated_label AND sentiment_label = lexicon_label
GROUP BY rated_label, lexicon_label
