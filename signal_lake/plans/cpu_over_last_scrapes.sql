-- Mean and peak CPU of an experiment's pods over its latest three sampling times.
SELECT DISTINCT experiment_id, metric_name, timestamp_ms,
       count(*) OVER (PARTITION BY experiment_id, metric_name, timestamp_ms) AS samples,
       avg(metric_value) OVER latest AS mean_cpu, max(metric_value) OVER latest AS peak_cpu
FROM telemetry
WHERE signal_type = 'metric' AND contains(metric_name, 'cpu') AND experiment_id IS NOT NULL
  AND timestamp_ms IS NOT NULL AND metric_value IS NOT NULL AND NOT isnan(metric_value)
WINDOW latest AS (PARTITION BY experiment_id, metric_name ORDER BY timestamp_ms GROUPS BETWEEN 2 PRECEDING AND CURRENT ROW)
