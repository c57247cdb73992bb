raw AS (SELECT * FROM movie_rows),
$first_valid
