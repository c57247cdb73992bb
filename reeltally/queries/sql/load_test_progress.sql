WITH $requests
SELECT test_id, row_number() OVER so_far AS completed, planned_requests,
       count(*) FILTER (is_ok) OVER so_far AS ok,
       date_diff('microsecond', started_at, finished_at) / 1e6 AS elapsed_seconds
FROM load_tests JOIN requests USING (test_id)
WINDOW so_far AS (PARTITION BY test_id ORDER BY finished_at, request_id)
QUALIFY completed % 500 = 0 OR completed = count(*) OVER (PARTITION BY test_id)
