WITH $movies,
$reports
SELECT * FROM decade_trend ORDER BY decade
