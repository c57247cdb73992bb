WITH $results,
log_lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, regexp_split_to_array(content, '[\r\n]') AS lines FROM bench_files)
),
matches AS (
    SELECT file_id, line_no,
           unnest(regexp_extract(line, '(?:run|pass) ([0-9]+): ([0-9]+(?:\.[0-9]+)?) s\z', ['n', 't']))
    FROM log_lines
),
timings AS (
    SELECT *
    FROM matches
    WHERE n <> ''
    QUALIFY line_no >= coalesce(
        max(line_no) FILTER (ltrim(n, '0') = '1') OVER (PARTITION BY file_id), 0)
),
attempts AS (
    SELECT file_id, list(t::DOUBLE ORDER BY line_no) AS logged FROM timings GROUP BY file_id
)
SELECT file_id, trial_id, coalesce(logged, []) AS logged_seconds, list_avg(logged) AS logged_average,
       CASE WHEN logged IS NULL THEN 'no_runs'
            WHEN runs_seconds IS NULL THEN 'recovered'
            WHEN list_bool_and([coalesce(abs(pair[1] - pair[2]) < 1.0000005e-4, false)
                                FOR pair IN list_zip(logged, runs_seconds)]) THEN 'confirmed'
            ELSE 'conflict' END AS verdict
FROM results LEFT JOIN attempts USING (file_id)
WHERE lower(file_name) NOT LIKE '%.json'
