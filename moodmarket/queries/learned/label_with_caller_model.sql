WITH votes AS (
    SELECT post_id, text, count(DISTINCT lower(term)) FILTER (polarity = 'bullish') AS ups,
           count(DISTINCT lower(term)) FILTER (polarity = 'bearish') AS downs
    FROM {{first_posts}}
    LEFT JOIN lexicon ON contains(lower(text), lower(term))
    GROUP BY ALL
)
SELECT post_id,
       CASE WHEN text IS NULL THEN NULL WHEN ups > downs THEN 'positive' WHEN downs > ups THEN 'negative'
            WHEN ups = 0 THEN 'neutral' ELSE 'mixed' END AS sentiment_label
FROM votes
