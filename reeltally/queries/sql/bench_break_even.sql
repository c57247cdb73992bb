WITH $timed,
sizes AS (
    SELECT own.workload, own.executors, count(*) AS trials,
           count(*) FILTER (own.seconds < baseline.seconds) AS wins,
           geomean(baseline.seconds / own.seconds) AS typical_speedup
    FROM latest AS own
    JOIN latest AS baseline ON baseline.trial_id = own.trial_id AND baseline.executors = 0
    WHERE own.executors >= 1 AND own.workload IS NOT NULL
    GROUP BY own.workload, own.executors
)
SELECT *,
       min(executors) FILTER (2 * wins > trials) OVER (PARTITION BY workload)
           AS break_even_executors
FROM sizes
