-- The percent change from `open_price` to `close_price`, to ten decimals and then to two.
round(((close_price - open_price) / nullif(open_price, 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE
