WITH voted AS (
    SELECT *, count(result_rows) OVER (PARTITION BY trial_id, result_rows) AS votes
    FROM (SELECT DISTINCT * FROM bench_timings WHERE trial_id IS NOT NULL)
)
SELECT trial_id, count(*) AS records, count(result_rows) AS checked, min(result_rows) AS min_rows,
       max(result_rows) AS max_rows,
       CASE WHEN checked < 2 THEN 'unchecked' WHEN min_rows = max_rows THEN 'agree'
            ELSE 'differ' END AS verdict,
       checked - max(votes) AS odd_records
FROM voted
GROUP BY trial_id
