WITH raw AS (SELECT * FROM movie_rows),
$lightly_cleaned
SELECT movie_id, title, coalesce(original_title, '未知') AS original_title, year, rating_score,
       rating_count, collect_count, coalesce(genres, '未知') AS genres,
       coalesce(countries, '未知') AS countries, coalesce(directors, '未知') AS directors,
       coalesce(summary, '暂无简介') AS summary
FROM movies
