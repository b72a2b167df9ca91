WITH weekly AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, word, count(*) AS post_count
    FROM {{content_words}}
    GROUP BY ALL
), grown AS (
    SELECT this.*, coalesce(previous.post_count, 0) AS previous_count,
           (this.post_count + 1) / (previous_count + 1) AS growth
    FROM weekly this
    LEFT JOIN weekly previous ON previous.word = this.word AND previous.week_start = this.week_start - 7
    WHERE this.post_count >= 5 AND this.week_start > (SELECT min(event_date) FROM {{first_posts}})
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, word)::INT AS position, word,
       post_count, previous_count, growth
FROM grown
QUALIFY position <= 20
