WITH post_records AS {{read_post_landing}}, candle_records AS {{read_candle_landing}}
FROM {{fact_of_landed_records}}
