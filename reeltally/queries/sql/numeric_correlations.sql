WITH $movies,
fields AS (
    SELECT unnest(['year', 'rating_score', 'rating_count', 'collect_count']) AS field,
           unnest(range(4)) AS field_no
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY field_no ORDER BY value)
               + (count(*) OVER (PARTITION BY field_no, value) - 1) / 2 AS mean_rank
    FROM (SELECT movie_id, unnest(range(4)) AS field_no,
                 unnest([year, rating_score, rating_count, collect_count]) AS value
          FROM movies
          WHERE rating_score > 0)
),
pairs AS (
    SELECT a.field_no AS a_no, b.field_no AS b_no, count(*) AS n,
           corr(a.value, b.value) AS pearson, corr(a.mean_rank, b.mean_rank) AS spearman
    FROM ranked AS a JOIN ranked AS b USING (movie_id)
    GROUP BY a.field_no, b.field_no
)
SELECT a.field AS field_a, b.field AS field_b, coalesce(n, 0) AS movie_count,
       nullif(pearson, 'NaN'::DOUBLE) AS pearson, nullif(spearman, 'NaN'::DOUBLE) AS spearman
FROM fields AS a
JOIN fields AS b ON a.field_no < b.field_no
LEFT JOIN pairs ON a_no = a.field_no AND b_no = b.field_no
