WITH $versions,
months AS (
    SELECT DISTINCT date_trunc('month', fetched_at)::DATE AS month_start
    FROM versions
    WHERE fetched_at IS NOT NULL
),
movies AS (
    SELECT *
    FROM months JOIN versions ON fetched_at IS NULL OR fetched_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month_start, movie_id
                               ORDER BY fetched_at DESC NULLS LAST, update_id DESC) = 1
),
$mentions
SELECT month_start, tag AS genre, count(DISTINCT movie_id) AS movie_count,
       avg(rating_score) AS avg_rating, try_cast(sum(rating_count) AS BIGINT) AS total_rating_count
FROM mentions
WHERE field = 'genres'
GROUP BY month_start, tag
