$csv_records,
raw AS (
    SELECT file_id, record_no,
           row_number() OVER (ORDER BY file_id, record_no) AS row_no,
           try_cast(regexp_extract(cells[1], '\A *([+-]?[0-9]+) *\z', 1) AS BIGINT) AS movie_id,
           cells[2] AS title, cells[3] AS original_title, cells[4] AS year,
           cells[5] AS rating_score, cells[6] AS rating_count, cells[7] AS collect_count,
           cells[8] AS genres, cells[9] AS countries, cells[10] AS directors, cells[11] AS summary,
           len(cells) <> 11 AS ragged
    FROM csv_records
    WHERE record_no > 0
)
