WITH $csv_records,
headers AS (SELECT file_id, cells AS header FROM csv_records WHERE record_no = 0),
files AS (
    SELECT file_id, nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
    FROM movie_files
)
SELECT file_id,
       header IS NOT DISTINCT FROM
           ['movie_id', 'title', 'original_title', 'year', 'rating_score', 'rating_count',
            'collect_count', 'genres', 'countries', 'directors', 'summary'] AS header_ok,
       count(cells) AS records,
       count(*) FILTER (len(cells) < len(header)) AS short_records,
       count(*) FILTER (len(cells) > len(header)) AS long_records,
       count(*) FILTER (contains(array_to_string(cells, ''), chr(10))) AS multiline_records,
       copy_of
FROM files
LEFT JOIN headers USING (file_id)
LEFT JOIN (SELECT * FROM csv_records WHERE record_no > 0) USING (file_id)
GROUP BY file_id, header, copy_of
