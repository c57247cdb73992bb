WITH $movies,
weighted AS (
    SELECT movie_id, title, rating_score, rating_count,
           (rating_count * rating_score + 1000 * avg(rating_score) OVER ())
               / (rating_count::DOUBLE + 1000) AS weighted_score
    FROM movies
    WHERE rating_score > 0 AND rating_count > 0
)
SELECT row_number() OVER (ORDER BY weighted_score DESC, movie_id)::INTEGER AS position, *
FROM weighted
QUALIFY position <= 100
