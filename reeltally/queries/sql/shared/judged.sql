raw AS (SELECT * FROM movie_rows),
$first_valid,
-- Every raw row with the numbers of the rules that it breaks.
rules AS (
    SELECT unnest(range(1, 10))::INTEGER AS rule_no,
           unnest(['null_movie_id', 'null_title', 'null_year', 'null_rating_score',
                   'year_not_number', 'year_out_of_range', 'score_not_number',
                   'score_out_of_range', 'repeated_id']) AS rule
),
breaches AS (
    SELECT row_no, rule_no, min(rule_no) OVER (PARTITION BY row_no) AS first_rule_no
    FROM (SELECT row_no,
                 unnest(range(1, 10)) AS rule_no,
                 unnest([movie_id IS NULL, title IS NULL, year_text IS NULL,
                         rating_score_text IS NULL,
                         year_text IS NOT NULL AND year IS NULL,
                         year NOT BETWEEN 1880 AND 2030,
                         rating_score_text IS NOT NULL AND rating_score IS NULL,
                         rating_score NOT BETWEEN 0 AND 10,
                         row_no IN (SELECT row_no FROM valid EXCEPT SELECT row_no FROM movies)
                 ]) AS broken
          FROM typed)
    WHERE broken
)
