WITH $movies,
$mentions
SELECT tag AS director, count(*) AS movie_count, min(year) AS first_year, max(year) AS last_year,
       try_cast(sum(rating_count) AS BIGINT) AS total_rating_count,
       avg(nullif(rating_score, 0)) AS avg_rated,
       first(movie_id ORDER BY rating_score DESC, rating_count DESC, movie_id) AS best_movie_id
FROM tags
WHERE field = 'directors'
GROUP BY tag
