WITH $requests,
per_test AS (
    SELECT url, concurrency, count(*) AS n, count(*) FILTER (is_ok) AS ok,
           sum(duration_seconds) AS latency,
           date_diff('microsecond', started_at, max(finished_at)) / 1e6 AS seconds
    FROM load_tests JOIN requests USING (test_id)
    GROUP BY test_id, url, concurrency, started_at
)
SELECT url, concurrency, count(*) AS tests, sum(n)::BIGINT AS completed,
       sum(n - ok) / sum(n) AS failure_rate, sum(latency) / sum(n) AS avg_latency_seconds,
       sum(ok) / sum(seconds) AS ok_per_second,
       ok_per_second / nullif(lag(ok_per_second) OVER (PARTITION BY url ORDER BY concurrency), 0)
           AS gain
FROM per_test
WHERE seconds > 0
GROUP BY url, concurrency
