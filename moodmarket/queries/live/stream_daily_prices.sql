-- However the stream is cut, it must end where the batch job does.
FROM {{daily_prices}}
