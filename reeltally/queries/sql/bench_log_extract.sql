WITH $results
SELECT * EXCLUDE (file_name) FROM results
