-- Every report of restarts with its pod's total so far and the scenario that ran then.
WITH ticks AS (
  SELECT experiment_id, timestamp_ms, min(scenario) AS scenario FROM telemetry
  WHERE event_type = 'POLL_TICK' AND scenario IS NOT NULL AND experiment_id IS NOT NULL AND timestamp_ms IS NOT NULL
  GROUP BY ALL),
restarts AS (
  SELECT experiment_id, pod, timestamp_ms, restart_count, scenario,
         CAST(sum(restart_count) OVER (PARTITION BY experiment_id, pod ORDER BY timestamp_ms) AS BIGINT) AS restarts_so_far
  FROM telemetry WHERE restart_count > 0 AND pod IS NOT NULL AND timestamp_ms IS NOT NULL)
SELECT r.experiment_id, r.pod, r.timestamp_ms, r.restart_count, r.restarts_so_far, coalesce(r.scenario, t.scenario) AS scenario
FROM restarts r ASOF LEFT JOIN ticks t ON r.experiment_id = t.experiment_id AND r.timestamp_ms >= t.timestamp_ms
