WITH labeled_posts AS (
    SELECT word_symbol AS symbol, event_date, sentiment_label
    FROM {{first_posts}}
    JOIN {{tag_whole_words}} USING (post_id)
    JOIN {{score_whole_words}} USING (post_id)
), mention_days AS {{mention_counting}}, price_days AS {{daily_prices}}
SELECT symbol, count(*) AS days, sum(total_mentions)::BIGINT AS total_mentions,
       sum(aligned_flag)::BIGINT AS aligned_days, 100 * avg(aligned_flag) AS alignment_pct
FROM {{fact_join}}
GROUP BY symbol
