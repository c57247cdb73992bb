WITH raw AS (SELECT * FROM movie_rows),
$typed,
readings AS (
    SELECT *
    FROM (SELECT *, unnest([false, true]) AS lenient FROM typed)
    WHERE movie_id IS NOT NULL AND genres IS NOT NULL AND rating_score IS NOT NULL
      AND NOT (lenient AND genres IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan'))
    QUALIFY row_number() OVER (PARTITION BY lenient, movie_id ORDER BY row_no) = 1
),
pieces AS (SELECT *, unnest(string_split(genres, '/')) AS piece FROM readings)
SELECT CASE WHEN lenient
            THEN regexp_replace(piece, '\A[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g')
            ELSE trim(piece, ' ') END AS genre,
       count(DISTINCT movie_id) FILTER (NOT lenient) AS strict_movies,
       count(DISTINCT movie_id) FILTER (lenient) AS lenient_movies,
       avg(rating_score) FILTER (NOT lenient) AS strict_avg,
       avg(rating_score) FILTER (lenient) AS lenient_avg
FROM pieces
WHERE genre NOT IN ('', 'Unknown')
GROUP BY genre
