WITH early_posts AS (FROM {{landed_posts}} WHERE landed_at < '2025-08-01'),
     early_candles AS (FROM {{landed_candles}} WHERE landed_at < '2025-08-01'),
     built AS (WITH posts AS (FROM early_posts), candles AS (FROM early_candles) FROM {{sentiment_price_fact}}),
     relabeled AS (
         WITH posts AS (FROM early_posts)
         SELECT post_id, symbol, event_date,
                if(event_date BETWEEN '2025-07-01' AND '2025-07-31', w.sentiment_label, s.sentiment_label) AS label
         FROM {{scored_posts}} s JOIN {{score_whole_words}} w USING (post_id)
     ),
     mended AS (
         WITH candles AS (FROM early_candles)
         SELECT symbol, timestamp, event_date, coalesce(r.open, c.open) AS open, coalesce(r.close, c.close) AS close
         FROM {{first_candles}} c LEFT JOIN {{recover_quarantined_candles}} r USING (symbol, timestamp)
     ),
     repaired AS (
         WITH labeled_posts AS (SELECT *, label AS sentiment_label FROM relabeled), kept_candles AS (FROM mended),
              mention_days AS {{mention_counting}}, price_days AS {{price_reduction}}
         FROM {{fact_join}}
     ),
     updated AS (
         WITH labeled_posts AS (
             SELECT symbol, event_date, sentiment_label FROM {{scored_posts}} ANTI JOIN relabeled USING (post_id)
             UNION ALL SELECT symbol, event_date, label FROM relabeled
         ), kept_candles AS (
             FROM {{first_candles}} ANTI JOIN mended USING (symbol, timestamp) UNION ALL BY NAME FROM mended
         ), mention_days AS {{mention_counting}}, price_days AS {{price_reduction}}
         FROM {{fact_join}}
     )
SELECT 'built' AS stage, * FROM built
UNION ALL SELECT 'repaired', * FROM repaired
UNION ALL SELECT 'updated', * FROM updated
