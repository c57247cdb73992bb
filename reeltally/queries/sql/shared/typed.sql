-- The rows of "raw" with their numbers read; the texts stay as year_text and so on.
typed AS (
    SELECT * REPLACE (
               try_cast(regexp_extract(year, whole, 1) AS INTEGER) AS year,
               CASE WHEN regexp_matches(rating_score, whole)
                         AND isfinite(try_cast(rating_score AS DOUBLE))
                    THEN try_cast(rating_score AS DOUBLE) END AS rating_score,
               try_cast(regexp_extract(rating_count, whole, 1) AS BIGINT) AS rating_count,
               try_cast(regexp_extract(collect_count, whole, 1) AS BIGINT) AS collect_count),
           raw.year AS year_text,
           raw.rating_score AS rating_score_text,
           raw.rating_count AS rating_count_text,
           raw.collect_count AS collect_count_text
    FROM (SELECT *, '\A *([+-]?[0-9]+)(\.[0-9]+)? *\z' AS whole FROM raw) AS raw
)
