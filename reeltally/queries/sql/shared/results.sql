-- Every file of bench_files with the members of its result record.
texts AS (
    SELECT *,
           CASE WHEN lower(file_name) LIKE '%.json' THEN regexp_replace(content, '\A\x{FEFF}', '')
                ELSE regexp_extract_all(content, 'A3_RESULT_JSON=(\{[^\r\n]*\})', 1)[-1] END AS text
    FROM bench_files
),
-- DuckDB tolerates NaN and trailing commas, which JSON does not.
objects AS (
    SELECT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '\A\s*\{')
                     AND NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '0', 'g'),
                                            'NaN|Infinity|,\s*[]}]')
                THEN text END::JSON AS record
    FROM texts
),
results AS (
    SELECT file_id, trial_id, file_name,
           CASE WHEN text IS NULL THEN 'no_result' WHEN record IS NULL THEN 'bad_json' ELSE 'ok' END
               AS status,
           CASE WHEN json_type(record, 'engine') = 'VARCHAR' THEN record ->> 'engine' END AS engine,
           CASE WHEN json_type(record, 'executors') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> 'executors' AS INTEGER) END AS executors,
           CASE WHEN json_type(record, 'runs_seconds') = 'ARRAY'
                     AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                                      json_type(record, '$$.runs_seconds[*]'))
                THEN try_cast(record -> 'runs_seconds' AS DOUBLE[]) END AS runs_seconds,
           CASE WHEN json_type(record, 'average_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(record ->> 'average_seconds' AS DOUBLE) END AS average_seconds,
           CASE WHEN json_type(record, 'result_rows') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> 'result_rows' AS BIGINT) END AS result_rows
    FROM objects
)
