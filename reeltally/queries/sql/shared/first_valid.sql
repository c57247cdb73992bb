$valid,
movies AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_no) = 1
)
