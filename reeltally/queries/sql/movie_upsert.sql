WITH $versions
SELECT movie_id, title, year, rating_score, rating_count, collect_count, genres, update_id,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN first_row_no IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY movie_id
                           ORDER BY fetched_at DESC NULLS LAST, update_id DESC) = 1
