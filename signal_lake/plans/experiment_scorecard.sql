-- Every experiment's bottleneck evidence and its top-ranked cause.
WITH e AS (
  SELECT experiment_id, count(*) AS rows,
    count(*) FILTER (WHERE signal_type = 'metric' AND contains(metric_name, 'cpu') AND (metric_value > 0.8 OR isnan(metric_value))) AS high_cpu,
    count(*) FILTER (WHERE event_type = 'subprocess_kill') AS kills,
    count(*) FILTER (WHERE event_type IN ('connectivity_lost', 'connectivity_resumed')) AS connectivity,
    count(*) FILTER (WHERE signal_type = 'flow' AND verdict = 'DROPPED') AS drops,
    coalesce(sum(restart_count) FILTER (WHERE restart_count > 0), 0) AS restarts
  FROM telemetry WHERE experiment_id IS NOT NULL GROUP BY experiment_id)
SELECT *, CASE WHEN high_cpu > 0 THEN 'CPU_SATURATION' WHEN kills > 0 THEN 'SUBPROCESS_KILLS'
               WHEN connectivity > 0 THEN 'CONNECTIVITY_CYCLING' WHEN drops > 0 THEN 'NETWORK_DROPS'
               WHEN restarts > 0 THEN 'POD_RESTARTS' END AS top_bottleneck
FROM e
