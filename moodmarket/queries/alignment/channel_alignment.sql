WITH moods AS (
    SELECT subreddit, symbol, event_date, count(*) AS posted, sign(sum(sentiment_score)) AS mood
    FROM {{scored_posts}}
    WHERE subreddit IS NOT NULL
    GROUP BY ALL
)
SELECT subreddit, sum(posted)::BIGINT AS post_count, count(*) AS calls, count(*) FILTER (mood != 0) AS decided_calls,
       count(*) FILTER (mood != 0 AND mood = sign(price_change_pct)) AS aligned_calls,
       100 * aligned_calls / calls AS alignment_pct
FROM moods
JOIN {{sentiment_price_fact}} USING (symbol, event_date)
GROUP BY subreddit
