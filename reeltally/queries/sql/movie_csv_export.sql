WITH $movies
SELECT movie_id, nullif(title, '') AS title, nullif(original_title, '') AS original_title, year,
       rating_score, rating_count, collect_count, nullif(genres, '') AS genres,
       nullif(countries, '') AS countries, nullif(directors, '') AS directors,
       nullif(summary, '') AS summary
FROM movies
