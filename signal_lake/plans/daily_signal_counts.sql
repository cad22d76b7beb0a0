-- Rows per UTC day and signal kind with weekday (0 = Sunday) and first and last event time.
SELECT make_timestamp(timestamp_ms * 1000)::DATE AS day,
       dayofweek(make_timestamp(timestamp_ms * 1000)) AS weekday,
       signal_type, count(*) AS rows,
       make_timestamp(min(timestamp_ms) * 1000) AS first_at,
       make_timestamp(max(timestamp_ms) * 1000) AS last_at
FROM telemetry WHERE timestamp_ms IS NOT NULL
GROUP BY 1, 2, 3
