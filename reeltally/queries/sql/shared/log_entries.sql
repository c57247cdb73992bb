-- One row per line of a log; the stamp is null unless the line is an entry.
lines AS (
    SELECT file_id,
           unnest(regexp_split_to_array(regexp_replace(content, '\A\x{FEFF}', ''), '[\r\n]'))
               AS line
    FROM bench_files
    WHERE lower(file_name) NOT LIKE '%.json'
),
log_entries AS (
    SELECT file_id,
           CASE WHEN regexp_matches(line, '\A\d\d/\d\d/\d\d \d\d:\d\d:\d\d [A-Z]+ ')
                THEN try_strptime('20' || line[:17], '%Y/%m/%d %H:%M:%S') END AS stamp,
           split_part(line, ' ', 3) AS level,
           line[20 + length(level):] AS message
    FROM lines
)
