WITH $requests
SELECT test_id, url, planned_requests, concurrency, count(request_id) AS completed,
       count(*) FILTER (is_ok) AS ok, count(*) FILTER (NOT is_ok) AS failed,
       coalesce(date_diff('microsecond', started_at, max(finished_at)) / 1e6, 0) AS total_seconds,
       CASE WHEN total_seconds > 0 THEN completed / total_seconds ELSE 0 END AS requests_per_second,
       coalesce(avg(duration_seconds), 0) AS avg_latency_seconds
FROM load_tests LEFT JOIN requests USING (test_id)
GROUP BY test_id, url, planned_requests, concurrency, started_at
