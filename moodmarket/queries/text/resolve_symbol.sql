SELECT p.keyword, count(*) AS post_count, p.symbol, coalesce(k.symbol, 'UNKNOWN') AS trimmed_symbol
FROM {{scored_posts}} p
LEFT JOIN asset_keywords k ON k.keyword = lower(trim(p.keyword, ' '))
GROUP BY ALL
