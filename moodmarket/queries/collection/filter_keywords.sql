FROM (SELECT *, {{first_keyword}} AS keyword FROM {{normalize_listings}})
WHERE keyword IS NOT NULL
