-- Nearest CPU sample within a minute of each kill, earlier sample on ties (brute force ranking).
-- Several samples at the winning time may differ in value, so the value is taken as the largest.
WITH k AS (SELECT experiment_id, timestamp_ms AS kill_ms, pod, row_number() OVER () AS kid
           FROM telemetry WHERE event_type = 'subprocess_kill' AND experiment_id IS NOT NULL AND timestamp_ms IS NOT NULL),
c AS (SELECT experiment_id, timestamp_ms AS cpu_ms, metric_value FROM telemetry
      WHERE signal_type = 'metric' AND contains(metric_name, 'cpu') AND timestamp_ms IS NOT NULL),
p AS (SELECT k.kid, k.experiment_id, k.kill_ms, k.pod, c.cpu_ms, c.metric_value,
             rank() OVER (PARTITION BY k.kid ORDER BY abs(c.cpu_ms - k.kill_ms), c.cpu_ms) AS r
      FROM k JOIN c ON c.experiment_id = k.experiment_id AND abs(c.cpu_ms - k.kill_ms) <= 60000)
SELECT experiment_id, kill_ms, pod, cpu_ms, cpu_ms - kill_ms AS gap_ms, max(metric_value) AS metric_value
FROM p WHERE r = 1 GROUP BY kid, experiment_id, kill_ms, pod, cpu_ms
