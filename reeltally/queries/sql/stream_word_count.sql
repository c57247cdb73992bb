SELECT word, count(*) AS occurrences, min(line_no) AS first_line_no
FROM (SELECT line_no, unnest(string_split(line_text, ' ')) AS word FROM text_lines)
GROUP BY word
