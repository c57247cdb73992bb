WITH $requests,
used AS (
    SELECT test_id, request_id, duration_seconds AS seconds,
           epoch_us(finished_at) - try_cast(round(duration_seconds * 1e6) AS BIGINT) AS sent
    FROM requests
    WHERE is_ok AND isfinite(duration_seconds) AND duration_seconds > 0
),
cuts AS (
    SELECT test_id, sent,
           count(*) OVER earlier AS before_requests,
           count(*) OVER later AS after_requests,
           avg(seconds) OVER earlier AS before_latency_seconds,
           avg(seconds) OVER later AS after_latency_seconds,
           before_requests * var_pop(seconds) OVER earlier
               + after_requests * var_pop(seconds) OVER later AS squares
    FROM used
    WINDOW earlier AS (PARTITION BY test_id ORDER BY sent, request_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY test_id ORDER BY sent, request_id
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
best AS (
    SELECT *
    FROM cuts
    WHERE before_requests >= 20 AND after_requests >= 20
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY round(squares, 10), before_requests) = 1
)
SELECT test_id, url,
       (SELECT count(*) FROM used WHERE used.test_id = load_tests.test_id) AS requests,
       before_requests,
       (sent - epoch_us(started_at)) / 1e6 AS change_seconds,
       before_latency_seconds, after_latency_seconds,
       before_latency_seconds / after_latency_seconds AS speedup
FROM load_tests LEFT JOIN best USING (test_id)
