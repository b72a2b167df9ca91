WITH tallies AS (
    SELECT *, count(*) FILTER (sentiment_score = 1) OVER so_far AS ups,
           count(*) FILTER (sentiment_score = -1) OVER so_far AS downs
    FROM {{scored_posts}}
    WHERE symbol != 'UNKNOWN'
    WINDOW so_far AS (PARTITION BY symbol, event_date ORDER BY arrival_id)
)
SELECT symbol, event_date, post_id, if(ups > downs, 'positive', 'negative') AS direction, ups AS positive_mentions,
       downs AS negative_mentions
FROM tallies
WHERE (ups >= 5 AND ups >= 3 * downs) OR (downs >= 5 AND downs >= 3 * ups)
QUALIFY row_number() OVER (PARTITION BY symbol, event_date ORDER BY arrival_id) = 1
