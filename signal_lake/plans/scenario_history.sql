-- Each scenario's experiments by start, each compared with the one before.
WITH tried AS (
  SELECT scenario, experiment_id, min(timestamp_ms) AS started_ms, count(*) AS bursts,
         max(injection_rate_pct) FILTER (NOT isnan(injection_rate_pct)) AS rate, max(elapsed_ms) AS duration_ms
  FROM telemetry
  WHERE event_type = 'BURST_COMPLETE' AND experiment_id IS NOT NULL AND scenario IS NOT NULL AND timestamp_ms IS NOT NULL
  GROUP BY ALL)
SELECT *, lag(experiment_id) OVER w AS previous_experiment, rate - lag(rate) OVER w AS rate_delta,
       duration_ms - lag(duration_ms) OVER w AS ms_delta,
       CASE WHEN lag(experiment_id) OVER w IS NULL THEN NULL WHEN rate > lag(rate) OVER w + 1 THEN 'BETTER'
            WHEN rate < lag(rate) OVER w - 1 THEN 'WORSE' ELSE 'SAME' END AS verdict
FROM tried WINDOW w AS (PARTITION BY scenario ORDER BY started_ms, experiment_id)
