SELECT landed_at, record_key AS symbol, event_time AS timestamp,
       (record ->> 'open')::DOUBLE AS open, (record ->> 'high')::DOUBLE AS high,
       (record ->> 'low')::DOUBLE AS low, (record ->> 'close')::DOUBLE AS close, record
FROM {{line_objects}}
WHERE feed = 'prices' AND record IS NOT NULL
