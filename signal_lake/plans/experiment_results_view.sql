-- Run results projected for the experiment_results view.
SELECT experiment_id, scenario, pods_requested, running, elapsed_ms, injection_rate, gateway_replicas, webhook_replicas
FROM telemetry WHERE signal_type = 'experiment_result'
