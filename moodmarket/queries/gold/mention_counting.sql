-- Mentions per symbol and `event_date` of the enclosing query's `labeled_posts`.
SELECT symbol, event_date,
       count(*) FILTER (lower(sentiment_label) = 'positive') AS positive_mentions,
       count(*) FILTER (lower(sentiment_label) = 'negative') AS negative_mentions,
       count(*) FILTER (lower(sentiment_label) = 'neutral') AS neutral_mentions,
       count(*) AS total_mentions
FROM labeled_posts
GROUP BY ALL
