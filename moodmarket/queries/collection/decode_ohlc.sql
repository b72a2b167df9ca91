SELECT response_id, fetched_at, coin_id, make_timestamp((entry[1] * 1000)::BIGINT) AS timestamp,
       entry[2] AS open, entry[3] AS high, entry[4] AS low, entry[5] AS close
FROM (SELECT response_id, fetched_at, coin_id, unnest(entries) AS entry FROM {{response_entries}})
