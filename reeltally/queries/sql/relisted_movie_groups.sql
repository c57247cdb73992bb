WITH RECURSIVE $movies,
names AS (
    SELECT movie_id, year,
           translate(trim(unnest([title, original_title]), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM movies
),
anchors AS (
    SELECT movie_id, min(movie_id) OVER (PARTITION BY year, name) AS anchor
    FROM names
    WHERE name <> ''
),
links AS (
    SELECT movie_id AS a, anchor AS b FROM anchors UNION SELECT anchor, movie_id FROM anchors
),
reached (origin, movie_id) AS (
    SELECT movie_id, movie_id FROM movies WHERE movie_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = movie_id WHERE b > origin
)
SELECT movie_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY movie_id
