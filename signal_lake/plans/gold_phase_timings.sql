-- Every completed phase of all experiments.
SELECT experiment_id, scenario, event_type, elapsed_ms AS duration_ms, timestamp
FROM telemetry WHERE event_type = 'PHASE_COMPLETE'
ORDER BY experiment_id NULLS LAST, scenario NULLS LAST, timestamp NULLS LAST
