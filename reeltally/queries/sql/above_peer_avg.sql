WITH $movies,
$mentions,
compared AS (
    SELECT *,
           count(*) OVER peers AS peer_count,
           avg(rating_score) OVER peers AS peer_avg,
           score_units * count(*) OVER peers - sum(score_units) OVER peers AS excess
    FROM tags
    WHERE field = 'genres' AND rating_score > 0
    WINDOW peers AS (PARTITION BY tag, decade)
)
SELECT movie_id, tag AS genre, decade, rating_score, peer_count, peer_avg,
       sign(excess) * ((abs(excess) + 5000 * peer_count) // (10000 * peer_count)) / 100 AS margin
FROM compared
WHERE rating_count >= 1000
