WITH $requests,
lines AS (
    SELECT test_id, url, count(*) AS ok, avg(duration_seconds) AS avg_latency_seconds,
           max(elapsed) - min(elapsed) AS span,
           CASE WHEN span > 0 THEN regr_slope(duration_seconds, elapsed) END AS slope
    FROM (SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS elapsed
          FROM requests JOIN load_tests USING (test_id))
    WHERE is_ok AND isfinite(duration_seconds)
    GROUP BY test_id, url
)
SELECT test_id, url, ok, avg_latency_seconds,
       slope * 60 AS drift_per_minute, slope * span AS total_drift
FROM lines
