-- Kills per experiment and those with a saturated CPU sample in the five seconds before (brute force).
WITH k AS (SELECT experiment_id, timestamp_ms FROM telemetry
           WHERE event_type = 'subprocess_kill' AND experiment_id IS NOT NULL),
s AS (SELECT experiment_id, timestamp_ms FROM telemetry
      WHERE signal_type = 'metric' AND contains(metric_name, 'cpu') AND (metric_value > 0.8 OR isnan(metric_value))),
f AS (SELECT k.experiment_id,
             EXISTS (SELECT 1 FROM s WHERE s.experiment_id = k.experiment_id
                       AND s.timestamp_ms BETWEEN k.timestamp_ms - 5000 AND k.timestamp_ms) AS sat
      FROM k)
SELECT experiment_id, count(*) AS kills, count(*) FILTER (WHERE sat) AS saturated_kills,
       (count(*) FILTER (WHERE sat))::DOUBLE / count(*) AS saturated_share
FROM f GROUP BY experiment_id
