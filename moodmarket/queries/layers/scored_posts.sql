WITH kept_posts AS {{first_posts}}
FROM {{scoring}}
