WITH $movies
SELECT year, count(*) AS movie_count, count(*) FILTER (rating_score = 0) AS unrated_count,
       avg(rating_score) AS avg_rating, avg(nullif(rating_score, 0)) AS avg_rated,
       (SELECT avg(nullif(rating_score, 0)) FROM movies AS recent
        WHERE recent.year BETWEEN movies.year - 4 AND movies.year) AS avg_rated_5y
FROM movies
GROUP BY year
