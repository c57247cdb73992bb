WITH raw AS (SELECT * FROM movie_rows),
$lightly_cleaned,
sorted AS (
    SELECT field, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
           list(value ORDER BY value NULLS LAST) AS items
    FROM numbers
    GROUP BY field
)
SELECT field, n AS value_count, mean, stddev, items[1] AS minimum, items[(n + 3) // 4] AS q1,
       items[(n + 1) // 2] AS median, items[(3 * n + 3) // 4] AS q3, items[n] AS maximum
FROM sorted
