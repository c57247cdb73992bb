-- One row per mention of a tag in a list field of "movies"; tags has each of them once.
lists AS (
    SELECT *,
           unnest(['genres', 'countries', 'directors']) AS field,
           string_split(unnest([genres, countries, directors]), '/') AS pieces
    FROM movies
),
mentions AS (
    SELECT *
    FROM (SELECT *, trim(unnest(pieces), ' ') AS tag, generate_subscripts(pieces, 1) AS place
          FROM lists)
    WHERE tag NOT IN ('', 'Unknown')
),
tags AS (
    SELECT * FROM mentions
    QUALIFY row_number() OVER (PARTITION BY movie_id, field, tag ORDER BY place) = 1
)
