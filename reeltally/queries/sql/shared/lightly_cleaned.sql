$typed,
movies AS (
    SELECT * FROM typed
    WHERE movie_id IS NOT NULL AND title IS NOT NULL
      AND year_text IS NOT NULL AND rating_score_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_no) = 1
),
-- One null per field keeps the field in the statistics of an empty table.
numbers AS (
    SELECT unnest(['year', 'rating_score', 'rating_count', 'collect_count']) AS field,
           unnest([year::DOUBLE, rating_score, rating_count::DOUBLE, collect_count::DOUBLE])
               AS value
    FROM movies
    UNION ALL
    SELECT unnest(['year', 'rating_score', 'rating_count', 'collect_count']), NULL
)
