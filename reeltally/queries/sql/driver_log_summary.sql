WITH $log_entries
SELECT file_id, count(stamp) AS entries, count(stamp) FILTER (level = 'WARN') AS warnings,
       count(stamp) FILTER (level = 'ERROR') AS errors, min(stamp) AS first_at,
       max(stamp) AS last_at, date_diff('second', first_at, last_at) AS wall_seconds
FROM log_entries
GROUP BY file_id
