-- The cleaned catalogue and all valid updates; only the latter have a fetched_at.
raw AS (
    SELECT * FROM movie_rows
    UNION ALL BY NAME
    SELECT DISTINCT * FROM movie_updates WHERE fetched_at IS NOT NULL
),
$valid,
versions AS (
    SELECT *, min(row_no) OVER (PARTITION BY movie_id) AS first_row_no
    FROM valid
    QUALIFY row_no IS NULL OR row_no = first_row_no
)
