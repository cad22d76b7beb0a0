-- Sorted metric names per experiment and the expected gateway metrics it lacks.
WITH n AS (
  SELECT experiment_id, list(DISTINCT metric_name ORDER BY metric_name) AS names
  FROM telemetry
  WHERE signal_type = 'metric' AND experiment_id IS NOT NULL AND metric_name IS NOT NULL
  GROUP BY experiment_id)
SELECT experiment_id, names, len(names) AS name_count, list_contains(names, 'gw_cpu_ratio') AS has_gw_cpu,
       list_sort(list_filter(['gw_cpu_ratio', 'mem_ratio', 'wh_queue_depth'], lambda x: NOT list_contains(names, x))) AS missing
FROM n
