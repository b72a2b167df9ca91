SELECT coin_id, response_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, status, body, symbol
FROM payloads
JOIN assets USING (coin_id)
