-- The fact with each day's net sentiment, which is null without posts.
SELECT *, (positive_mentions - negative_mentions) / nullif(total_mentions, 0) AS net, price_change_pct AS change
FROM {{sentiment_price_fact}}
