WITH counts(table_name, action, checked, passes) AS (
    SELECT 'raw_posts', 'drop', count(*),
           MAP {'non_null_post_id': count(post_id), 'valid_created_utc': count(created_utc)}
    FROM posts
    UNION ALL
    SELECT 'bronze_posts', 'keep', count(*),
           MAP {'non_null_text': count(text), 'non_empty_text': count(*) FILTER (regexp_matches(text, '[^ ]')),
                'non_null_subreddit': count(subreddit), 'non_null_keyword': count(keyword)}
    FROM {{first_posts}}
    UNION ALL
    SELECT 'silver_posts', 'fail', count(*),
           MAP {'non_null_post_id': count(post_id), 'valid_created_ts': count(created_utc)}
    FROM {{first_posts}}
    UNION ALL
    SELECT 'raw_prices', 'drop', count(*), MAP {'non_null_symbol': count(symbol), 'valid_timestamp': count(timestamp)}
    FROM candles
    UNION ALL
    SELECT 'bronze_prices', 'keep', count(*),
           MAP {'non_null_symbol': count(symbol), 'non_null_timestamp': count(timestamp), 'non_null_open': count(open),
                'non_null_high': count(high), 'non_null_low': count(low), 'non_null_close': count(close)}
    FROM {{first_candles}}
    UNION ALL
    SELECT 'silver_prices', 'fail', count(*),
           MAP {'non_null_symbol': count(symbol), 'valid_timestamp': count(timestamp)}
    FROM {{first_candles}}
)
SELECT table_name, rule.key AS rule_name, action, rule.value AS passed, checked - rule.value AS failed
FROM (SELECT *, unnest(map_entries(passes)) AS rule FROM counts)
