FROM {{post_words}}
WHERE length(word) >= 3 AND word NOT IN (SELECT keyword FROM asset_keywords)
