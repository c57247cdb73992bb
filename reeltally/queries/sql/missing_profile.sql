WITH raw AS (SELECT * FROM movie_rows),
$field_values
SELECT field,
       count(row_no) AS total_rows,
       count(row_no) - count(value) AS nulls,
       count(*) FILTER (is_missing) AS missing,
       ((20000 * missing + total_rows) // nullif(2 * total_rows, 0)) / 100 AS missing_pct
FROM fields LEFT JOIN field_values USING (field)
GROUP BY field
