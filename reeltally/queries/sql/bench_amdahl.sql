WITH $timed
SELECT own.trial_id, own.executors,
       one.seconds / own.seconds AS speedup,
       speedup / own.executors AS efficiency,
       least(1, greatest(0, (1 - 1 / speedup) * own.executors / (own.executors - 1)))
           AS parallel_fraction,
       least(own.executors, greatest(1, speedup)) AS amdahl_speedup
FROM latest AS own JOIN latest AS one ON one.trial_id = own.trial_id AND one.executors = 1
WHERE own.executors >= 2
