WITH raw AS (SELECT * FROM movie_rows),
$field_values,
patterns AS (
    SELECT coalesce(string_agg(field, ',' ORDER BY field_no) FILTER (is_missing), 'none')
               AS pattern,
           (count(*) FILTER (is_missing))::INTEGER AS missing_fields
    FROM field_values
    GROUP BY row_no
)
SELECT *, count(*) AS row_count, count(*) / (SELECT count(*) FROM raw) AS share
FROM patterns
GROUP BY pattern, missing_fields
