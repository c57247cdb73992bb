WITH $movies,
$mentions,
words AS (
    SELECT DISTINCT movie_id, unnest(regexp_extract_all(summary, '\pL+')) AS word FROM movies
),
spread AS (SELECT word, count(*) AS with_word FROM words GROUP BY word),
weighted AS (
    SELECT tag AS genre, word, count(*) AS movie_count,
           count(*) * ln((SELECT count(*) FROM movies) / with_word) AS weight
    FROM (SELECT movie_id, tag FROM tags WHERE field = 'genres')
    JOIN words USING (movie_id)
    JOIN spread USING (word)
    GROUP BY tag, word, with_word
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY weight DESC, word)::INTEGER
           AS position,
       word, movie_count, weight
FROM weighted
QUALIFY position <= 10
