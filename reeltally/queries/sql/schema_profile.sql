WITH raw AS (SELECT * FROM movie_rows),
$field_values,
cells AS (
    SELECT struct_pack(field) AS place, value FROM fields LEFT JOIN field_values USING (field)
),
$inferred
SELECT place.*, filled, non_numbers, inferred_type FROM inferred
