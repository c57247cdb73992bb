-- The records with a positive mean time, and the latest of them for each trial and setup.
timed AS (
    SELECT DISTINCT *, list_avg(list_filter(runs_seconds, lambda run: isfinite(run))) AS seconds
    FROM bench_timings
    WHERE seconds > 0
),
latest AS (
    SELECT * FROM timed
    WHERE trial_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trial_id, executors ORDER BY record_id DESC) = 1
)
