-- Each day's fact row is built anew as of every date on which something landed for it. For that the date is made
-- part of the symbol.
WITH known_posts AS (SELECT *, landed_at::DATE AS known FROM {{scored_posts}}),
     known_candles AS (SELECT *, landed_at::DATE AS known FROM {{first_candles}}),
     dates AS (
         SELECT symbol, event_date, known AS valid_from FROM known_posts
         UNION SELECT symbol, event_date, known FROM known_candles
     ),
     labeled_posts AS (
         SELECT * REPLACE (struct_pack(name := symbol, valid_from) AS symbol)
         FROM known_posts JOIN dates USING (symbol, event_date) WHERE known <= valid_from
     ),
     kept_candles AS (
         SELECT * REPLACE (struct_pack(name := symbol, valid_from) AS symbol)
         FROM known_candles JOIN dates USING (symbol, event_date) WHERE known <= valid_from
     ),
     mention_days AS {{mention_counting}},
     price_days AS {{price_reduction}},
     shown AS (
         SELECT * REPLACE (symbol['name'] AS symbol), symbol['valid_from'] AS valid_from,
                (positive_mentions, negative_mentions, neutral_mentions, total_mentions, open_price, close_price)
                    AS seen
         FROM {{fact_join}}
     ),
     versions AS (
         FROM shown QUALIFY seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY symbol, event_date ORDER BY valid_from)
     )
SELECT * EXCLUDE (seen), lead(valid_from) OVER (PARTITION BY symbol, event_date ORDER BY valid_from) AS valid_to
FROM versions
