-- The burst summary of the default experiment, as its table function returns it.
SELECT scenario,
       max(running) AS max_running,
       max(injected) AS max_injected,
       max(injection_rate_pct) AS injection_rate_pct,
       max(elapsed_ms) AS duration_ms,
       max(peak_running) AS peak_running,
       count(*) FILTER (WHERE event_type = 'subprocess_kill') AS kill_count,
       count(*) FILTER (WHERE verdict = 'DROPPED') AS drop_count
FROM telemetry
WHERE experiment_id = 'soak-gw-baseline'
  AND (event_type IN ('POLL_TICK', 'BURST_COMPLETE', 'subprocess_kill') OR signal_type = 'flow')
GROUP BY scenario
ORDER BY scenario NULLS LAST
