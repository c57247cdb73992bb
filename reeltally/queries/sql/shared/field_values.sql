-- The eleven fields of "raw" as text, one row per value.
field_names AS (
    SELECT ['movie_id', 'title', 'original_title', 'year', 'rating_score', 'rating_count',
            'collect_count', 'genres', 'countries', 'directors', 'summary'] AS names
),
fields AS (
    SELECT unnest(names) AS field, generate_subscripts(names, 1) AS field_no FROM field_names
),
field_values AS (
    SELECT *, coalesce(trim(value, ' '), '') = '' AS is_missing
    FROM (SELECT *,
                 unnest(range(1, 12)) AS field_no,
                 unnest([movie_id::VARCHAR, title, original_title, year, rating_score, rating_count,
                         collect_count, genres, countries, directors, summary]) AS value
          FROM raw)
    JOIN fields USING (field_no)
)
