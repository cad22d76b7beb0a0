-- Least-squares fit of duration on requested pods per gateway replica count.
SELECT gateway_replicas, count(*) AS runs,
       CASE WHEN var_pop(pods_requested) > 0 THEN regr_slope(elapsed_ms, pods_requested) END AS slope,
       CASE WHEN var_pop(pods_requested) > 0 THEN regr_intercept(elapsed_ms, pods_requested) END AS intercept,
       CASE WHEN var_pop(pods_requested) > 0 AND var_pop(elapsed_ms) > 0 THEN corr(elapsed_ms, pods_requested) END AS corr,
       stddev_samp(elapsed_ms) AS stddev_ms,
       median(elapsed_ms::DOUBLE) AS median_ms
FROM telemetry
WHERE signal_type = 'experiment_result' AND pods_requested IS NOT NULL AND elapsed_ms IS NOT NULL
  AND gateway_replicas IS NOT NULL
GROUP BY gateway_replicas
