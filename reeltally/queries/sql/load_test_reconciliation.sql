SELECT test_id, planned_requests, count(DISTINCT request_id) AS completed,
       count(request_id) - completed AS copies,
       CASE WHEN planned_requests IS NULL THEN 'unlisted'
            WHEN completed = 0 THEN 'empty'
            WHEN completed < planned_requests THEN 'short'
            WHEN completed > planned_requests THEN 'over'
            ELSE 'complete' END AS state
FROM load_tests FULL JOIN load_requests USING (test_id)
GROUP BY test_id, planned_requests
