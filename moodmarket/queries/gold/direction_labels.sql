FROM (VALUES
    ('positive_day', 'Positive', '#2ecc71'),
    ('negative_day', 'Negative', '#e74c3c'),
    ('neutral_day', 'Neutral', '#95a5a6')
) directions(sentiment_direction, sentiment_label, color_code)
