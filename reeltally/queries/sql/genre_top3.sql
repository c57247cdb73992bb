WITH $movies,
$mentions
SELECT tag AS genre,
       row_number() OVER (PARTITION BY tag
                          ORDER BY rating_score DESC, rating_count DESC, movie_id)::INTEGER
           AS rank_in_genre,
       movie_id, title, rating_score, rating_count
FROM tags
WHERE field = 'genres' AND rating_count >= 1000
QUALIFY rank_in_genre <= 3
