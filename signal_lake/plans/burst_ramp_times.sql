-- Per experiment and scenario: first poll tick, peak running, and when running first reached 90% of the peak.
WITH t AS (SELECT experiment_id, scenario, timestamp_ms, running FROM telemetry
           WHERE event_type = 'POLL_TICK' AND experiment_id IS NOT NULL AND timestamp_ms IS NOT NULL),
p AS (SELECT experiment_id, scenario, count(*) AS ticks, max(running) AS peak_running, min(timestamp_ms) AS first_tick_ms
      FROM t GROUP BY experiment_id, scenario),
r AS (SELECT p.experiment_id, p.scenario, min(t.timestamp_ms) AS reached_ms
      FROM p JOIN t ON t.experiment_id IS NOT DISTINCT FROM p.experiment_id AND t.scenario IS NOT DISTINCT FROM p.scenario
      WHERE t.running >= ceil(p.peak_running * 0.9)
      GROUP BY p.experiment_id, p.scenario)
SELECT p.experiment_id, p.scenario, ticks, peak_running, first_tick_ms, reached_ms, reached_ms - first_tick_ms AS ramp_ms
FROM p LEFT JOIN r ON r.experiment_id IS NOT DISTINCT FROM p.experiment_id AND r.scenario IS NOT DISTINCT FROM p.scenario
