WITH $movies,
$reports
SELECT * FROM above_decade_avg
