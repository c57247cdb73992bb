-- Lists every window of 200 bytes. Texts are written in hexadecimal, two digits to a byte.
WITH texts AS (SELECT doc_id, hex(coalesce(text, '')) AS digits FROM documents),
bytes AS (
    SELECT doc_id, generate_subscripts(pairs, 1) AS place, unnest(pairs) AS byte,
           unnest([digits[start:start + 399] FOR start IN range(1, length(digits), 2)]) AS following
    FROM (SELECT *, regexp_extract_all(digits, '..') AS pairs FROM texts)
),
windows AS (
    SELECT doc_id, place, byte,
           length(following) = 400 AND count(*) OVER (PARTITION BY md5(following)) > 1 AS is_repeated
    FROM bytes
),
marked AS (
    SELECT *,
           bool_or(is_repeated) OVER (in_order ROWS 199 PRECEDING) AS is_removed,
           bool_or(is_repeated) OVER (in_order ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING)
               AS follows_removed
    FROM windows
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
       count(place) AS n_bytes,
       count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), '')))
           AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
