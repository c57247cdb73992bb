WITH $csv_records,
header_columns AS (
    SELECT file_id, generate_subscripts(cells, 1)::INTEGER AS column_no, unnest(cells)
               AS column_name
    FROM csv_records
    WHERE record_no = 0
),
cells AS (
    SELECT struct_pack(file_id, column_no, column_name) AS place,
           CASE WHEN record_no > 0 THEN cells[column_no] END AS value
    FROM header_columns JOIN csv_records USING (file_id)
),
$inferred
SELECT place.*, filled, non_numbers, inferred_type FROM inferred
