WITH $csv_records,
header_columns AS (
    SELECT file_id, column_name, min(column_no) AS column_no
    FROM (SELECT file_id, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS column_name
          FROM csv_records
          WHERE record_no = 0)
    WHERE column_name IS NOT NULL
    GROUP BY ALL
),
cells AS (
    SELECT column_name AS place, record_no,
           CASE WHEN record_no > 0 THEN cells[column_no] END AS value,
           try_cast(regexp_extract(value, '\A *([+-]?[0-9]+(\.[0-9]+)?) *\z', 1) AS DOUBLE) AS parsed,
           CASE WHEN isfinite(parsed) THEN parsed END AS number
    FROM header_columns JOIN csv_records USING (file_id)
),
$inferred
SELECT place AS column_name,
       count(*) FILTER (record_no = 0) AS files,
       count(*) FILTER (record_no > 0) AS records,
       count(*) FILTER (record_no > 0 AND regexp_full_match(coalesce(value, ''), ' *')) AS missing,
       ((20000 * missing + records) // nullif(2 * records, 0)) / 100 AS missing_pct,
       inferred_type,
       count(number) AS numbers,
       avg(number) AS mean,
       stddev_samp(number) AS stddev,
       min(number) AS minimum,
       max(number) AS maximum
FROM cells JOIN inferred USING (place)
GROUP BY place, inferred_type
