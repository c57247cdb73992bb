WITH $log_entries
SELECT level, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS occurrences,
       count(DISTINCT file_id) AS logs, min(stamp) AS first_at, max(stamp) AS last_at
FROM log_entries
WHERE stamp IS NOT NULL AND level IN ('WARN', 'ERROR')
GROUP BY level, pattern
