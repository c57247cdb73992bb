WITH $movies
SELECT movie_id, decade,
       rank() OVER (ORDER BY rating_score DESC, rating_count DESC) AS overall_rank,
       rank() OVER (PARTITION BY decade ORDER BY rating_score DESC, rating_count DESC)
           AS decade_rank,
       cume_dist() OVER (PARTITION BY decade ORDER BY rating_score, rating_count)
           AS decade_percentile
FROM movies
