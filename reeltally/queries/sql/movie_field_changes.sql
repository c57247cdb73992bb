WITH $updates,
fields AS (
    SELECT unnest(['title', 'original_title', 'year', 'rating_score', 'rating_count',
                   'collect_count', 'genres', 'countries', 'directors', 'summary']) AS field,
           unnest(range(1, 11)) AS place
),
fetches AS (
    SELECT [title, original_title, year::TEXT, abs(rating_score)::TEXT, rating_count::TEXT,
            collect_count::TEXT, genres, countries, directors, summary] AS texts,
           lag(texts) OVER (PARTITION BY movie_id ORDER BY fetched_at, update_id) AS earlier
    FROM valid
)
SELECT field, count(earlier) AS refetches,
       count(*) FILTER (texts[place] IS DISTINCT FROM earlier[place]) AS changes,
       changes / nullif(refetches, 0) AS change_rate
FROM fields LEFT JOIN fetches ON earlier IS NOT NULL
GROUP BY field
