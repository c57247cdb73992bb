WITH raw AS (SELECT * FROM movie_rows WHERE movie_id IS NOT NULL),
$typed
SELECT movie_id, row_no, title, rating_score, rating_count,
       count(*) OVER (PARTITION BY movie_id) AS versions
FROM typed
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY rating_count DESC NULLS LAST, row_no) = 1
