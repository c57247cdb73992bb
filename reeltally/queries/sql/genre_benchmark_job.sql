WITH $csv_rows,
$typed,
movies AS (
    SELECT * FROM typed
    WHERE movie_id IS NOT NULL AND genres IS NOT NULL AND rating_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_no) = 1
),
$mentions
SELECT tag AS genre, count(DISTINCT movie_id) AS movie_count, avg(rating_score) AS avg_rating
FROM mentions
WHERE field = 'genres'
GROUP BY tag
