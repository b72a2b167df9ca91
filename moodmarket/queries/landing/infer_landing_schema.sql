WITH hints(feed, column_name, data_type) AS (
    VALUES ('posts', 'post_id', 'string'), ('posts', 'created_utc', 'timestamp'), ('prices', 'timestamp', 'timestamp')
), fields AS (
    SELECT feed, column_name, nullif(json_type(record, '$."' || column_name || '"'), 'NULL') AS kind
    FROM (SELECT feed, record, unnest(json_keys(record)) AS column_name FROM {{line_objects}})
)
SELECT *, true AS hinted FROM hints
UNION ALL
SELECT feed, column_name,
       CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string' END,
       false
FROM fields
ANTI JOIN hints USING (feed, column_name)
GROUP BY feed, column_name
