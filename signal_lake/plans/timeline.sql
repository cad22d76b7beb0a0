-- The first 500 rows of the default experiment in timeline order: timestamp text, epoch ms, then every other column.
WITH o AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" NULLS LAST, "timestamp_ms" NULLS LAST, "cluster" NULLS LAST, "experiment_id" NULLS LAST, "signal_type" NULLS LAST, "source" NULLS LAST, "delivery_tier" NULLS LAST, "namespace" NULLS LAST, "pod" NULLS LAST, "container" NULLS LAST, "node" NULLS LAST, "app" NULLS LAST, "level" NULLS LAST, "message" NULLS LAST, "event_type" NULLS LAST, "event_source" NULLS LAST, "metric_name" NULLS LAST, "metric_value" NULLS LAST, "src_pod" NULLS LAST, "src_namespace" NULLS LAST, "dst_pod" NULLS LAST, "dst_namespace" NULLS LAST, "protocol" NULLS LAST, "verdict" NULLS LAST, "l7_type" NULLS LAST, "dns_query" NULLS LAST, "http_method" NULLS LAST, "http_url" NULLS LAST, "flow_direction" NULLS LAST, "dst_port" NULLS LAST, "http_code" NULLS LAST, "akeyless_flow" NULLS LAST, "scenario" NULLS LAST, "running" NULLS LAST, "pending" NULLS LAST, "failed" NULLS LAST, "injected" NULLS LAST, "elapsed_ms" NULLS LAST, "peak_running" NULLS LAST, "injection_rate" NULLS LAST, "injection_rate_pct" NULLS LAST, "burst_replicas" NULLS LAST, "burst_running" NULLS LAST, "burst_injected" NULLS LAST, "burst_first_ready_ms" NULLS LAST, "burst_ready_ms" NULLS LAST, "burst_success_rate" NULLS LAST, "burst_admission_rate" NULLS LAST, "burst_gw_throughput" NULLS LAST, "restart_count" NULLS LAST, "state_reason" NULLS LAST, "qos_class" NULLS LAST, "predicted_gw_replicas" NULLS LAST, "predicted_wh_replicas" NULLS LAST, "predicted_min_secs" NULLS LAST, "predicted_throughput" NULLS LAST, "prediction_error_pct" NULLS LAST, "prediction_formula" NULLS LAST, "prediction_verdict" NULLS LAST, "gw_request_duration_ms" NULLS LAST, "wh_admission_duration_ms" NULLS LAST, "gw_operation" NULLS LAST, "raw" NULLS LAST, "pods_requested" NULLS LAST, "gateway_replicas" NULLS LAST, "webhook_replicas" NULLS LAST, "init_containers" NULLS LAST, "secrets_per_pod" NULLS LAST, "ipamd_warmup_secs" NULLS LAST, "nodes" NULLS LAST, "customer" NULLS LAST, "confluence_page_id" NULLS LAST) AS position
  FROM telemetry WHERE experiment_id = 'soak-gw-baseline')
SELECT position, "timestamp", timestamp_ms, signal_type, pod, event_type, metric_name, message
FROM o WHERE position > 0 AND position <= 500
