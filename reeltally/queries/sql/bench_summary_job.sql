WITH $results
SELECT trial_id,
       arg_max(average_seconds, file_id) FILTER (executors = 0) AS baseline_seconds,
       arg_max(average_seconds, file_id) FILTER (executors = 1) AS one_seconds,
       arg_max(average_seconds, file_id) FILTER (executors = 2) AS two_seconds,
       baseline_seconds / one_seconds AS speedup_one,
       baseline_seconds / two_seconds AS speedup_two,
       one_seconds / two_seconds AS speedup_1_to_2,
       least(1, greatest(0, 2 * (1 - two_seconds / one_seconds))) AS parallel_fraction,
       least(2, greatest(1, speedup_1_to_2)) AS amdahl_speedup
FROM results
WHERE trial_id IS NOT NULL AND executors IN (0, 1, 2) AND average_seconds > 0
GROUP BY trial_id
HAVING count(DISTINCT executors) = 3
