WITH $movies
SELECT decade, band::INTEGER AS band,
       count(*) FILTER (ceil(rating_score) = band) AS movie_count,
       count(*) FILTER (ceil(rating_score) <= band) / count(*) AS cumulative_share
FROM (SELECT decade, rating_score, unnest(range(11)) AS band FROM movies)
GROUP BY decade, band
