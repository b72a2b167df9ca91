-- What is left of each document without the bytes that a repeated string of 200 bytes covers.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
), bytes AS (
    SELECT doc_id, place, data[place:place] AS byte, data[place:place + 199] AS ahead
    FROM texts, range(1, octet_length(data) + 1) places(place)
), counted AS (
    SELECT doc_id, place, byte, octet_length(ahead) = 200 AND count(*) OVER (PARTITION BY ahead) > 1 AS repeats
    FROM bytes
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed
    FROM counted
), edged AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM covered
)
SELECT doc_id,
       count(place) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN edged USING (doc_id)
GROUP BY doc_id
