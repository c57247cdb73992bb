$typed,
-- The rows fit for analysis. score_units is the score in exact millionths.
valid AS (
    SELECT * REPLACE (
               coalesce(rating_count, 0) AS rating_count,
               coalesce(collect_count, 0) AS collect_count,
               coalesce(genres, 'Unknown') AS genres,
               coalesce(countries, 'Unknown') AS countries,
               coalesce(directors, 'Unknown') AS directors),
           year // 10 * 10 AS decade,
           round(rating_score * 1000000)::HUGEINT AS score_units
    FROM typed
    WHERE movie_id IS NOT NULL AND title IS NOT NULL
      AND year BETWEEN 1880 AND 2030 AND rating_score BETWEEN 0 AND 10
)
