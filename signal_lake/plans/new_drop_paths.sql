-- Paths that dropped flows only in the second half of the four weeks.
WITH d AS (SELECT src_pod, dst_pod, timestamp_ms FROM telemetry
           WHERE signal_type = 'flow' AND verdict = 'DROPPED' AND timestamp_ms IS NOT NULL),
a AS (SELECT src_pod, dst_pod, count(*) AS drops FROM d WHERE timestamp_ms >= 1773619200000 GROUP BY ALL)
SELECT * FROM a WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.timestamp_ms < 1773619200000
    AND d.src_pod IS NOT DISTINCT FROM a.src_pod AND d.dst_pod IS NOT DISTINCT FROM a.dst_pod)
