WITH kept AS (
    SELECT DISTINCT * REPLACE (list_filter(runs_seconds, lambda run: isfinite(run)) AS runs_seconds)
    FROM bench_timings
)
SELECT record_id, engine, executors, runs_seconds, list_avg(runs_seconds) AS average_seconds,
       result_rows
FROM kept
WHERE len(runs_seconds) > 0
