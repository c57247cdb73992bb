WITH $requests,
sorted AS (
    SELECT test_id, is_ok, count(*) AS n, list(duration_seconds ORDER BY duration_seconds) AS items
    FROM requests
    GROUP BY test_id, is_ok
)
SELECT test_id, CASE WHEN is_ok THEN 'ok' ELSE 'failed' END AS outcome, n AS requests,
       items[(50 * n + 99) // 100] AS p50, items[(95 * n + 99) // 100] AS p95,
       items[(99 * n + 99) // 100] AS p99, items[n] AS max_seconds
FROM sorted
