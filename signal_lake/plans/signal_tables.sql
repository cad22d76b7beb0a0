-- Per-kind view names and their row counts.
SELECT 'events_' || signal_type AS view_name, count(*) AS row_count
FROM telemetry WHERE signal_type IS NOT NULL GROUP BY signal_type
