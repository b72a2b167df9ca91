-- The rows of the enclosing query's `kept_posts`, with lexicon sentiment and ticker.
SELECT *, if(text IS NULL, NULL, ['negative', 'neutral', 'positive'][sentiment_score + 2]) AS sentiment_label
FROM (
    SELECT p.*,
           CASE WHEN EXISTS (FROM lexicon WHERE polarity = 'bullish' AND contains(lower(p.text), term)) THEN 1
                WHEN EXISTS (FROM lexicon WHERE polarity = 'bearish' AND contains(lower(p.text), term)) THEN -1
                ELSE 0 END AS sentiment_score,
           coalesce(k.symbol, 'UNKNOWN') AS symbol
    FROM kept_posts p
    LEFT JOIN asset_keywords k ON k.keyword = lower(p.keyword)
)
