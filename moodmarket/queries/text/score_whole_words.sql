SELECT post_id,
       CASE WHEN bool_or(polarity = 'bullish') THEN 1 WHEN bool_or(polarity = 'bearish') THEN -1
            ELSE 0 END AS sentiment_score,
       if(text IS NULL, NULL, ['negative', 'neutral', 'positive'][sentiment_score + 2]) AS sentiment_label
FROM {{first_posts}}
LEFT JOIN {{whole_word_hits}} USING (post_id)
GROUP BY post_id, text
