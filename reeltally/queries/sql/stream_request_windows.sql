WITH $requests
SELECT test_id, time_bucket(INTERVAL 10 SECONDS, finished_at) AS window_start, count(*)
           AS completed,
       count(*) FILTER (is_ok) AS ok, count(*) FILTER (NOT is_ok) AS failed,
       count(*) / 10 AS requests_per_second, avg(duration_seconds) AS avg_latency_seconds
FROM requests
GROUP BY test_id, window_start
