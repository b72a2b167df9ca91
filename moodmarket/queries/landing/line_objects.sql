-- Every line of both feeds, with its JSON object, key and time where it has them.
SELECT feed, line_id, make_timestamp(epoch_us(landed_at)) AS landed_at, line,
       CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS record,
       record ->> if(feed = 'posts', 'post_id', 'symbol') AS record_key,
       record ->> if(feed = 'posts', 'created_utc', 'timestamp') AS time_text,
       make_timestamp(epoch_us(try_cast(regexp_extract(time_text, '^\d+-\d+-\d+T.*') AS TIMESTAMPTZ))) AS event_time
FROM (SELECT 'posts' AS feed, * FROM post_lines UNION ALL SELECT 'prices', * FROM candle_lines)
