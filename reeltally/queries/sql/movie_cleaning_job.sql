WITH $csv_rows,
$field_values,
$lightly_cleaned,
sizes AS (SELECT (SELECT count(*) FROM raw) AS earlier, count(*) AS later FROM movies)
SELECT 'rows' AS subject,
       unnest(['before', 'after', 'removed']) AS measure,
       unnest([earlier, later, earlier - later])::DOUBLE AS value
FROM sizes
UNION ALL
SELECT field, unnest(['missing', 'missing_pct']),
       unnest([missing, ((20000 * missing + total) // nullif(2 * total, 0)) / 100])
FROM (SELECT field, count(*) FILTER (is_missing) AS missing, count(is_missing) AS total
      FROM fields LEFT JOIN field_values USING (field)
      GROUP BY field)
UNION ALL
SELECT field, unnest(['count', 'mean', 'stddev', 'min', 'max']),
       unnest([count(value), avg(value), stddev_samp(value), min(value), max(value)])
FROM numbers
GROUP BY field
