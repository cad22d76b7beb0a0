-- Mean of the last five CPU samples and of the trailing minute, per pod and metric.
WITH s AS (SELECT DISTINCT * FROM telemetry
           WHERE signal_type = 'metric' AND contains(metric_name, 'cpu') AND experiment_id IS NOT NULL
             AND pod IS NOT NULL AND timestamp_ms IS NOT NULL AND NOT isnan(metric_value))
SELECT experiment_id, pod, metric_name, timestamp_ms, metric_value,
       avg(metric_value) OVER (PARTITION BY experiment_id, pod, metric_name ORDER BY timestamp_ms, metric_value
                               ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg_last5,
       avg(metric_value) OVER (PARTITION BY experiment_id, pod, metric_name ORDER BY timestamp_ms
                               RANGE BETWEEN 60000 PRECEDING AND CURRENT ROW) AS avg_1min
FROM s
