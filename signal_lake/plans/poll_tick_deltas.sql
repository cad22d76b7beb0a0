-- Change in running pods and time between successive poll ticks of each scenario.
WITH t AS (SELECT DISTINCT * FROM telemetry WHERE event_type = 'POLL_TICK' AND experiment_id IS NOT NULL
             AND scenario IS NOT NULL AND timestamp_ms IS NOT NULL)
SELECT experiment_id, scenario, timestamp_ms, running,
       lag(running) OVER w AS prev_running,
       running - lag(running) OVER w AS running_delta,
       timestamp_ms - lag(timestamp_ms) OVER w AS gap_ms,
       lead(timestamp_ms) OVER w AS next_ms
FROM t
WINDOW w AS (PARTITION BY experiment_id, scenario ORDER BY timestamp_ms, running NULLS LAST)
