SELECT * EXCLUDE (record) FROM {{candle_objects}}
