WITH $requests,
gaps AS (
    SELECT *, finished_at - lag(finished_at) OVER (PARTITION BY test_id ORDER BY finished_at) AS gap
    FROM requests
    WHERE NOT is_ok
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 5 SECONDS)
               OVER (PARTITION BY test_id ORDER BY finished_at)
               AS burst_no
    FROM gaps
)
SELECT test_id, min(finished_at) AS first_failure_at, max(finished_at) AS last_failure_at,
       count(*) AS failures, count(*) - count(status) AS unanswered
FROM numbered
GROUP BY test_id, burst_no
HAVING count(*) >= 3
