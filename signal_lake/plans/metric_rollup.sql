-- Per experiment, metric and minute: samples, NaN samples and min, max and mean of real values.
SELECT experiment_id, metric_name, timestamp_ms - (timestamp_ms % 60000) AS minute,
       count(*) AS samples,
       count(*) FILTER (WHERE isnan(metric_value)) AS nan_samples,
       min(metric_value) FILTER (WHERE NOT isnan(metric_value)) AS min_value,
       max(metric_value) FILTER (WHERE NOT isnan(metric_value)) AS max_value,
       avg(metric_value) FILTER (WHERE NOT isnan(metric_value)) AS mean_value
FROM telemetry
WHERE signal_type = 'metric' AND experiment_id IS NOT NULL AND metric_name IS NOT NULL AND timestamp_ms IS NOT NULL
GROUP BY ALL
