-- The latest poll tick of every experiment and scenario.
SELECT experiment_id, scenario, timestamp_ms, running, injected, elapsed_ms, injection_rate_pct
FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id, scenario
                 ORDER BY timestamp_ms DESC, running DESC NULLS LAST, injected DESC NULLS LAST,
                          elapsed_ms DESC NULLS LAST, injection_rate_pct DESC NULLS LAST) AS rn
      FROM telemetry WHERE event_type = 'POLL_TICK' AND timestamp_ms IS NOT NULL)
WHERE rn = 1
