WITH memberships AS (
    SELECT *,
           unnest(['category', 'month_name', 'weekday_name', 'is_weekend', 'sentiment_direction', 'price_direction',
                   'all']) AS slice_name,
           unnest([category, month_name, weekday_name, is_weekend::VARCHAR, sentiment_direction, price_direction,
                   'all']) AS member
    FROM {{star_join}}
)
SELECT slice_name, coalesce(member, '(none)') AS slice_value, count(*) AS days,
       sum(positive_mentions)::BIGINT AS positive_mentions, sum(negative_mentions)::BIGINT AS negative_mentions,
       sum(neutral_mentions)::BIGINT AS neutral_mentions, sum(total_mentions)::BIGINT AS total_mentions,
       sum(aligned_flag)::BIGINT AS aligned_days, 100 * avg(aligned_flag) AS alignment_pct
FROM memberships
GROUP BY ALL
