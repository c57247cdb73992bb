WITH $movies,
$mentions
SELECT tag AS director, movie_id, year, rating_score,
       count(*) OVER earlier + 1 AS career_no,
       avg(rating_score) OVER earlier AS prior_avg,
       coalesce(rating_score > max(rating_score) OVER earlier, true) AS new_best
FROM tags
WHERE field = 'directors' AND rating_score > 0
WINDOW earlier AS (PARTITION BY tag ORDER BY year, movie_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
