SELECT 'dim_symbol' AS dimension, symbol AS member, coin_name, category FROM assets
UNION ALL BY NAME
SELECT 'dim_date' AS dimension, event_date::VARCHAR AS member, * EXCLUDE (event_date) FROM {{calendar_days}}
UNION ALL BY NAME
SELECT 'dim_sentiment_direction' AS dimension, sentiment_direction AS member, sentiment_label, color_code
FROM {{direction_labels}}
