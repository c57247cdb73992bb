WITH $timed
SELECT workload, count(*) AS records,
       regr_intercept(seconds, 1 / executors) AS serial_seconds,
       regr_slope(seconds, 1 / executors) AS parallel_seconds,
       serial_seconds + parallel_seconds / 32 AS predicted_seconds_32
FROM timed
WHERE workload IS NOT NULL AND executors >= 1
GROUP BY workload
HAVING count(DISTINCT executors) >= 2
