SELECT feed, line_id, landed_at,
       CASE WHEN record IS NULL THEN 'malformed'
            WHEN record_key IS NULL THEN 'missing_key'
            WHEN time_text IS NULL THEN 'missing_time'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason,
       line
FROM {{line_objects}}
WHERE reason IS NOT NULL AND NOT regexp_full_match(line, '[ \t]*')
