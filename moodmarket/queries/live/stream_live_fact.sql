-- However the streams are cut and interleaved, they must end where the batch job does.
FROM {{sentiment_price_fact}}
