SELECT term, polarity, count(title) AS substring_posts,
       (SELECT count(*) FROM {{whole_word_hits}} hits WHERE hits.term = listed.term) AS word_posts,
       count(*) FILTER (polarity = 'bearish' AND sentiment_score = 1) AS overruled_posts
FROM lexicon listed
LEFT JOIN (SELECT lower(text) AS title, sentiment_score FROM {{scored_posts}}) ON contains(title, term)
GROUP BY term, polarity
