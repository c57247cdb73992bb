WITH $movies,
$mentions,
members AS (
    SELECT movie_id, tag, rating_score, count(*) OVER (PARTITION BY tag) AS size
    FROM tags
    WHERE field = 'genres'
)
SELECT a.tag AS genre_a, b.tag AS genre_b, count(*) AS movie_count,
       avg(nullif(a.rating_score, 0)) AS avg_rated,
       count(*) * (SELECT count(DISTINCT movie_id) FROM members) / (a.size * b.size) AS lift
FROM members AS a JOIN members AS b ON a.movie_id = b.movie_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.size, b.size
