WITH $updates,
marked AS (
    SELECT *, rating_score IS DISTINCT FROM lag(rating_score) OVER by_age AS starts
    FROM valid
    WINDOW by_age AS (PARTITION BY movie_id ORDER BY fetched_at, update_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER by_age AS version_no
    FROM marked
    WINDOW by_age AS (PARTITION BY movie_id ORDER BY fetched_at, update_id)
)
SELECT movie_id, version_no, min(rating_score) AS rating_score, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY movie_id ORDER BY version_no) AS valid_to,
       count(*) AS fetches
FROM numbered
GROUP BY movie_id, version_no
