WITH $judged
SELECT rule_no, rule,
       count(row_no) AS violations,
       count(*) FILTER (first_rule_no = rule_no) AS removed,
       ((SELECT count(*) FROM raw) - sum(removed) OVER (ORDER BY rule_no))::BIGINT AS remaining
FROM rules LEFT JOIN breaches USING (rule_no)
GROUP BY rule_no, rule
