WITH $movies,
$mentions,
members AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS producers FROM tags WHERE field = 'countries'
),
decades AS (SELECT decade, count(*) AS size FROM movies GROUP BY decade)
SELECT tag AS country, decade, count(*) AS movie_count,
       count(*) FILTER (producers > 1) AS coproductions, avg(nullif(rating_score, 0)) AS avg_rated,
       count(*) / size AS decade_share
FROM members JOIN decades USING (decade)
GROUP BY tag, decade, size
