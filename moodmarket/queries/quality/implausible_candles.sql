SELECT symbol, timestamp, open, high, low, close,
       (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) IS TRUE AS non_positive,
       (high < low) IS TRUE AS inverted,
       (open > high OR open < low OR close > high OR close < low) IS TRUE AS outside_range,
       (open > 0 AND close > 0 AND high > 10 * open AND high > 10 * close) IS TRUE AS spike
FROM {{first_candles}}
WHERE non_positive OR inverted OR outside_range OR spike
