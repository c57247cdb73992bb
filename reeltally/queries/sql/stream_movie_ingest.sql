WITH $csv_rows,
$first_valid
SELECT movie_id, file_id, title, year, rating_score, rating_count, collect_count, genres FROM movies
