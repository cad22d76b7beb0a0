-- Health flags per experiment and a bit mask of HTTP error classes.
SELECT experiment_id,
       bool_and(verdict = 'FORWARDED') FILTER (WHERE signal_type = 'flow' AND verdict IS NOT NULL) AS all_forwarded,
       coalesce(bool_or(restart_count > 0), false) AS any_restart,
       coalesce(bool_or(signal_type = 'metric' AND contains(metric_name, 'cpu') AND (metric_value > 0.8 OR isnan(metric_value))), false) AS any_saturation,
       coalesce(bit_or(CASE WHEN http_code BETWEEN 400 AND 499 THEN 1 WHEN http_code BETWEEN 500 AND 599 THEN 2
                            WHEN http_code IS NOT NULL THEN 4 END), 0) AS http_mask
FROM telemetry WHERE experiment_id IS NOT NULL
GROUP BY experiment_id
