WITH $movies,
$mentions
SELECT movie_id, field, tag, min(place)::INTEGER AS first_position, count(*)::INTEGER AS mentions
FROM mentions
GROUP BY movie_id, field, tag
