WITH labeled_posts AS {{scored_posts}}
FROM {{mention_counting}}
