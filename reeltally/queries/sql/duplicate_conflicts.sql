WITH raw AS (SELECT * FROM movie_rows WHERE movie_id IS NOT NULL),
$field_values,
conflicts AS (
    SELECT movie_id, list(field ORDER BY field_no) AS names
    FROM (SELECT movie_id, field, field_no FROM field_values
          GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
    GROUP BY movie_id
)
SELECT movie_id,
       count(*) AS row_count,
       count(DISTINCT [title, original_title, year, rating_score, rating_count, collect_count,
                       genres, countries, directors, summary]) AS variants,
       coalesce(any_value(names), []) AS conflicting_fields
FROM raw LEFT JOIN conflicts USING (movie_id)
GROUP BY movie_id
HAVING count(*) > 1
