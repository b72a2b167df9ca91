FROM (SELECT * EXCLUDE (position), {{first_keyword}} AS keyword FROM {{newest_per_channel}})
WHERE keyword IS NOT NULL
