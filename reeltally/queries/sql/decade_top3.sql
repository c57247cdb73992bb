WITH $movies,
$reports
SELECT * FROM decade_top3 ORDER BY decade DESC, rank_in_decade
