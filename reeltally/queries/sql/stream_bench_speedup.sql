WITH $results,
usable AS (SELECT * FROM results WHERE trial_id IS NOT NULL AND average_seconds > 0),
baselines AS (
    SELECT trial_id, max(file_id) AS baseline_file_id, arg_max(average_seconds, file_id) AS seconds
    FROM usable
    WHERE executors = 0
    GROUP BY trial_id
)
SELECT file_id, trial_id, executors, average_seconds, baseline_file_id,
       seconds / average_seconds AS speedup
FROM usable LEFT JOIN baselines USING (trial_id)
WHERE executors >= 1
