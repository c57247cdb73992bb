WITH raw AS (SELECT DISTINCT * FROM movie_updates WHERE fetched_at IS NOT NULL),
$field_values
SELECT fetched_at::DATE AS fetch_date, field, count(*) AS updates,
       count(*) FILTER (is_missing) AS missing,
       ((20000 * missing + updates) // (2 * updates)) / 100 AS missing_pct
FROM field_values
GROUP BY fetch_date, field
