-- Each post with each asset that a whole word of its title names.
SELECT DISTINCT post_id, symbol
FROM {{post_words}}
JOIN asset_keywords ON keyword = word
