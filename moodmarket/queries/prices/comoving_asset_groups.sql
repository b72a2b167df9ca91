WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS source, unnest([symbol_b, symbol_a]) AS target
    FROM {{asset_return_correlation}}
    WHERE round(correlation, 6) >= 0.7
), reach(symbol, member) AS (
    SELECT symbol, symbol FROM assets
    UNION
    SELECT symbol, target FROM reach JOIN links ON source = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size
FROM reach
GROUP BY symbol
