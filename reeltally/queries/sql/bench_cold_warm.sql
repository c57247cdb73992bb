WITH runs AS (
    SELECT workload, executors, unnest(runs_seconds) AS seconds,
           generate_subscripts(runs_seconds, 1) = 1 AS cold
    FROM (SELECT DISTINCT * FROM bench_timings WHERE workload IS NOT NULL)
)
SELECT workload, executors,
       count(*) FILTER (cold) AS cold_runs, count(*) FILTER (NOT cold) AS warm_runs,
       median(seconds) FILTER (cold) AS cold_median, median(seconds) FILTER (NOT cold)
           AS warm_median,
       cold_median / warm_median AS cold_ratio
FROM runs
WHERE isfinite(seconds) AND seconds > 0
GROUP BY workload, executors
