WITH $csv_rows,
$first_valid,
$reports
SELECT 'dataset' AS report, 1 AS position, 'movies' AS label, NULL::DOUBLE AS score,
       count(*) AS amount
FROM movies
UNION ALL
SELECT 'genre_stats', position, genre, avg_rating, movie_count FROM genre_stats
UNION ALL
SELECT 'top_rated', position, title, rating_score, rating_count FROM top_rated
UNION ALL
SELECT 'decade_trend', row_number() OVER (ORDER BY decade)::INTEGER, decade::VARCHAR, avg_rating,
       movie_count
FROM decade_trend
UNION ALL
SELECT 'decade_top3', row_number() OVER (ORDER BY decade DESC, rank_in_decade)::INTEGER, title,
       rating_score, rating_count
FROM decade_top3
UNION ALL
SELECT 'above_decade_avg', position, title, rating_above_decade_avg, rating_count
FROM above_decade_avg
