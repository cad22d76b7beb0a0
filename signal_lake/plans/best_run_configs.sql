-- Successful run configurations that no other of the same pod count beats on replicas and speed.
WITH tried AS (
  SELECT pods_requested, gateway_replicas, webhook_replicas, min(elapsed_ms) AS best_ms, count(*) AS runs
  FROM telemetry
  WHERE signal_type = 'experiment_result' AND injection_rate >= 99 AND NOT isnan(injection_rate)
    AND pods_requested > 0 AND gateway_replicas > 0 AND webhook_replicas > 0 AND elapsed_ms > 0
  GROUP BY ALL)
SELECT * FROM tried a
WHERE NOT EXISTS (
  SELECT 1 FROM tried b
  WHERE b.pods_requested = a.pods_requested AND b.gateway_replicas <= a.gateway_replicas
    AND b.webhook_replicas <= a.webhook_replicas AND b.best_ms <= a.best_ms
    AND (b.gateway_replicas < a.gateway_replicas OR b.webhook_replicas < a.webhook_replicas OR b.best_ms < a.best_ms))
