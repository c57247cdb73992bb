raw AS (SELECT DISTINCT * FROM movie_updates WHERE fetched_at IS NOT NULL),
$valid
