-- Scenarios with a completed burst in both experiments.
SELECT scenario FROM telemetry WHERE experiment_id = 'soak-gw-baseline' AND event_type = 'BURST_COMPLETE' AND scenario IS NOT NULL
INTERSECT
SELECT scenario FROM telemetry WHERE experiment_id = 'soak-gw-baseline ' AND event_type = 'BURST_COMPLETE' AND scenario IS NOT NULL
