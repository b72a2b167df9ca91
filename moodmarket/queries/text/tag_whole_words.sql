WITH found AS (
    SELECT post_id, arg_min(keyword, priority) AS keyword, arg_min(symbol, priority) AS symbol
    FROM (SELECT post_id, {{word_edges}} AS title FROM {{first_posts}})
    JOIN (SELECT *, keyword AS text, {{word_edges}} AS sought FROM asset_keywords) ON contains(title, sought)
    GROUP BY post_id
)
SELECT post_id, p.symbol, coalesce(found.keyword, 'unknown') AS word_keyword,
       coalesce(found.symbol, 'UNKNOWN') AS word_symbol, word_symbol != p.symbol AS changed
FROM {{scored_posts}} p
LEFT JOIN found USING (post_id)
