WITH $requests,
flights AS (
    SELECT test_id, finished_at, try_cast(round(duration_seconds * 1e6) AS BIGINT) AS micros
    FROM requests
),
edges AS (
    SELECT test_id, unnest([finished_at - to_microseconds(micros), finished_at]) AS moment,
           unnest([1, -1]) AS change
    FROM flights
    WHERE micros > 0
),
levels AS (
    SELECT *, (sum(change) OVER (PARTITION BY test_id ORDER BY moment))::BIGINT AS level FROM edges
)
SELECT test_id, level AS peak_in_flight, moment AS peak_at, concurrency
FROM levels LEFT JOIN load_tests USING (test_id)
QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY level DESC, moment) = 1
