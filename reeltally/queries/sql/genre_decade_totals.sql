WITH $movies,
$mentions,
members AS (
    SELECT tag AS genre, decade, rating_score, rating_count FROM tags WHERE field = 'genres'
    UNION ALL
    SELECT NULL, decade, rating_score, rating_count FROM movies
)
SELECT genre, decade, count(*) AS movie_count, avg(rating_score) AS avg_rating,
       try_cast(sum(rating_count) AS BIGINT) AS total_rating_count
FROM members
GROUP BY genre, ROLLUP (decade)
