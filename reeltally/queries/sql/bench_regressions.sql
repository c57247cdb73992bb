WITH $timed
SELECT record_id, workload, executors, recorded_at, seconds AS average_seconds,
       median(seconds) OVER recent AS usual_seconds, seconds / usual_seconds AS slowdown
FROM timed
WHERE workload IS NOT NULL AND recorded_at IS NOT NULL
WINDOW recent AS (PARTITION BY workload, executors ORDER BY recorded_at, record_id
                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3 AND seconds > 1.5 * usual_seconds
