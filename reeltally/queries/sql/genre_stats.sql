WITH $movies,
$reports
SELECT * FROM genre_stats
