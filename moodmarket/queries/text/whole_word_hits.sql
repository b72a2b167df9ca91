-- Each post with each lexicon term that its title holds as a whole word.
SELECT post_id, term, polarity
FROM (SELECT post_id, {{word_edges}} AS title FROM {{first_posts}})
JOIN (SELECT *, term AS text, {{word_edges}} AS sought FROM lexicon) ON contains(title, sought)
