WITH $csv_rows,
$field_values,
counts AS (
    SELECT file_id, field, count(*) AS records, count(*) FILTER (is_missing) AS missing
    FROM field_values
    GROUP BY file_id, field
),
usual AS (
    SELECT field, sum(missing) / sum(records) AS rate,
           ((20000 * sum(missing) + sum(records)) // (2 * sum(records))) / 100 AS usual_pct
    FROM counts
    GROUP BY field
)
SELECT file_id, field, records, missing,
       ((20000 * missing + records) // (2 * records)) / 100 AS missing_pct,
       usual_pct,
       (missing / records - rate) / nullif(sqrt(rate * (1 - rate) / records), 0) AS z_score
FROM counts JOIN usual USING (field)
