WITH labeled_posts AS (
    SELECT symbol, event_date,
           if(event_date BETWEEN '2025-07-01' AND '2025-07-31', w.sentiment_label, s.sentiment_label) AS sentiment_label
    FROM {{scored_posts}} s
    JOIN {{score_whole_words}} w USING (post_id)
)
SELECT *, event_date BETWEEN '2025-07-01' AND '2025-07-31' AS rescored
FROM {{mention_counting}}
