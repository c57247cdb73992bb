WITH $movies,
$reports
SELECT * FROM top_rated
