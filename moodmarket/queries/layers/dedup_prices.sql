-- The batch rebuild must give the rows that the stream stores.
FROM {{refine_prices}}
