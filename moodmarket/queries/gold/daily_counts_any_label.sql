WITH labeled_posts AS (
    SELECT coalesce(k.symbol, 'UNKNOWN') AS symbol, make_timestamp(epoch_us(created_utc))::DATE AS event_date,
           sentiment_label
    FROM rated_posts r
    LEFT JOIN asset_keywords k ON k.keyword = lower(r.keyword)
)
FROM {{mention_counting}}
