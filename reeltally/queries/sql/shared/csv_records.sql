-- Every record of movie_files, the header as number 0, with its values as a list.
csv_field AS (SELECT '(?:"(?:[^"]|"")*(?:"|\z))?(?:[^",\n][^,\n]*?)??' AS pattern),
csv_texts AS (
    SELECT file_id,
           list_filter(
               regexp_extract_all(regexp_replace(content, '\A\x{FEFF}', ''),
                                  '((?:' || pattern || ',)*' || pattern || ')(?:\r?\n|\z)', 1),
               lambda text: text <> '') AS texts
    FROM (SELECT *, (SELECT pattern FROM csv_field) AS pattern FROM movie_files)
),
csv_records AS (
    SELECT file_id,
           generate_subscripts(texts, 1) - 1 AS record_no,
           list_transform(
               regexp_extract_all(',' || unnest(texts), ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
               lambda written: nullif(
                   CASE WHEN starts_with(written, '"')
                        THEN regexp_replace(written[2:], '"("?)', '\1', 'g')
                        ELSE written END, '')) AS cells
    FROM csv_texts
)
