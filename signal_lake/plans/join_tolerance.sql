-- Kills and connectivity losses of the same experiment within ten seconds either way (brute force).
SELECT k.experiment_id, k.timestamp_ms AS kill_ms, l.timestamp_ms AS lost_ms, l.timestamp_ms - k.timestamp_ms AS gap_ms
FROM telemetry k JOIN telemetry l
  ON l.experiment_id = k.experiment_id AND abs(l.timestamp_ms - k.timestamp_ms) <= 10000
WHERE k.event_type = 'subprocess_kill' AND l.event_type = 'connectivity_lost'
