-- CPU samples above each threshold, per experiment.
WITH s AS (SELECT experiment_id, metric_value FROM telemetry
           WHERE signal_type = 'metric' AND contains(metric_name, 'cpu')
             AND experiment_id IS NOT NULL AND metric_value IS NOT NULL),
t AS (SELECT * FROM (VALUES (0.5), (0.6), (0.7), (0.8), (0.9), (1.0)) v(threshold))
SELECT s.experiment_id, t.threshold::DOUBLE AS threshold,
       count(*) FILTER (WHERE s.metric_value > t.threshold OR isnan(s.metric_value)) AS above
FROM s CROSS JOIN t GROUP BY 1, 2
