WITH $updates,
movies AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, update_id DESC) = 1
),
$reports
SELECT * EXCLUDE (year) FROM decade_top3
