-- Each response with its list of entries, which is null unless the response is a sound one.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
       CASE WHEN status = 200 AND json_valid(body)
                 AND regexp_full_match(body, '\s*\[(\s*\[([-+.,\deE\s]|null)*\]\s*,?)*\s*\]\s*')
            THEN from_json(body, '[["DOUBLE"]]') END AS entries
FROM payloads
