$mentions,
-- The five standard reports on "movies". Means are rounded in whole numbers, halves away from zero.
genre_stats AS (
    SELECT tag AS genre,
           count(DISTINCT movie_id) AS movie_count,
           ((sum(score_units) + 5000 * count(*)) // (10000 * count(*))) / 100 AS avg_rating,
           try_cast(sum(rating_count) AS BIGINT) AS total_rating_count,
           row_number() OVER (ORDER BY movie_count DESC, avg_rating DESC, genre)::INTEGER
               AS position
    FROM mentions
    WHERE field = 'genres'
    GROUP BY tag
),
top_rated AS (
    SELECT row_number() OVER (ORDER BY rating_score DESC, rating_count DESC, movie_id)::INTEGER
               AS position,
           movie_id, title, year, rating_score, rating_count, genres, countries
    FROM movies
    WHERE rating_count >= 1000
    QUALIFY position <= 10
),
decades AS (
    SELECT decade, count(*) AS n, sum(score_units) AS units, sum(rating_count) AS ratings
    FROM movies
    GROUP BY decade
),
decade_trend AS (
    SELECT decade,
           n AS movie_count,
           ((units + 5000 * n) // (10000 * n)) / 100 AS avg_rating,
           (sign(ratings) * ((2 * abs(ratings) + n) // (2 * n)))::BIGINT AS avg_rating_count
    FROM decades
),
decade_top3 AS (
    SELECT decade,
           row_number() OVER (PARTITION BY decade
                              ORDER BY rating_score DESC, rating_count DESC, movie_id)::INTEGER
               AS rank_in_decade,
           movie_id, title, year, rating_score, rating_count
    FROM movies
    WHERE rating_count >= 1000
    QUALIFY rank_in_decade <= 3
),
margins AS (
    SELECT movie_id, title, year, decade, rating_score,
           avg_rating AS decade_avg_rating,
           sign(score_units * n - units)
               * ((abs(score_units * n - units) + 5000 * n) // (10000 * n))
               / 100 AS rating_above_decade_avg,
           rating_count
    FROM movies JOIN decades USING (decade) JOIN decade_trend USING (decade)
    WHERE rating_count >= 1000
),
above_decade_avg AS (
    SELECT row_number() OVER (ORDER BY rating_above_decade_avg DESC, rating_count DESC, movie_id)
               ::INTEGER AS position,
           *
    FROM margins
    QUALIFY position <= 10
)
