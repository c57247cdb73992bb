WITH $judged
SELECT raw.row_no, raw.movie_id, raw.title, rule AS reason, movies.row_no AS kept_row_no
FROM raw
JOIN breaches USING (row_no)
JOIN rules USING (rule_no)
LEFT JOIN movies USING (movie_id)
WHERE rule_no = first_rule_no
