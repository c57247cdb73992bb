WITH $requests
SELECT url,
       CASE WHEN status IS NULL AND duration_seconds >= timeout_seconds THEN 'timeout'
            WHEN status IS NULL THEN 'no_connection'
            WHEN status BETWEEN 400 AND 499 THEN 'client_error'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            ELSE 'other_status' END AS cause,
       count(*) AS failures, count(DISTINCT test_id) AS tests,
       avg(duration_seconds) AS avg_latency_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
FROM requests JOIN load_tests USING (test_id)
WHERE NOT is_ok
GROUP BY url, cause
