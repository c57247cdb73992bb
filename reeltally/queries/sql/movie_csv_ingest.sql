WITH $csv_rows
SELECT * EXCLUDE (row_no) FROM raw
