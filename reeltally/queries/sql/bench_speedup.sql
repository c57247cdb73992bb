WITH $timed
SELECT own.trial_id, own.executors, own.record_id, own.engine, own.seconds AS average_seconds,
       baseline.seconds AS baseline_seconds, baseline.seconds / own.seconds AS speedup
FROM latest AS own
LEFT JOIN latest AS baseline ON baseline.trial_id = own.trial_id AND baseline.executors = 0
