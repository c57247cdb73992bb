WITH $movies,
placed AS (
    SELECT decade, greatest(rating_count, 0)::HUGEINT AS ratings,
           row_number() OVER (PARTITION BY decade ORDER BY rating_count) AS place,
           count(*) OVER (PARTITION BY decade) AS n
    FROM movies
)
SELECT decade, n AS movie_count, try_cast(sum(ratings) AS BIGINT) AS total_rating_count,
       coalesce(sum(ratings) FILTER (ratings >= 1000), 0) / nullif(sum(ratings), 0)
           AS popular_share,
       sum(ratings) FILTER (n - place < ceil(n / 100)) / nullif(sum(ratings), 0)
           AS top_percent_share,
       sum((2 * place - n - 1) * ratings) / nullif(n * sum(ratings), 0) AS gini
FROM placed
GROUP BY decade, n
