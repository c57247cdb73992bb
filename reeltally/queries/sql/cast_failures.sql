WITH raw AS (SELECT * FROM movie_rows),
$typed,
conversions AS (
    SELECT row_no,
           unnest(['year', 'rating_score', 'rating_count', 'collect_count']) AS field,
           unnest([year_text, rating_score_text, rating_count_text, collect_count_text])
               AS raw_value,
           unnest([year, rating_score, rating_count, collect_count]) AS number
    FROM typed
)
SELECT field, raw_value, count(*) AS occurrences, min(row_no) AS first_row_no
FROM conversions
WHERE raw_value IS NOT NULL AND number IS NULL
GROUP BY field, raw_value
