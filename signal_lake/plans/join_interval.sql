-- Every CPU sample of a kill's experiment in the five seconds up to the kill (brute force).
SELECT k.experiment_id, k.timestamp_ms AS kill_ms, k.pod, c.timestamp_ms AS cpu_ms, c.metric_name, c.metric_value,
       c.timestamp_ms - k.timestamp_ms AS gap_ms
FROM telemetry k JOIN telemetry c
  ON c.experiment_id = k.experiment_id
 AND c.timestamp_ms BETWEEN k.timestamp_ms - 5000 AND k.timestamp_ms
WHERE k.event_type = 'subprocess_kill' AND c.signal_type = 'metric' AND contains(c.metric_name, 'cpu')
