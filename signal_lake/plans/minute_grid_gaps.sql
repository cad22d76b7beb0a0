-- Every minute of the hot experiment's span with its metric sample count.
WITH r AS (SELECT (timestamp_ms // 60000) * 60000 AS minute, signal_type FROM telemetry
           WHERE experiment_id = 'soak-gw-baseline' AND timestamp_ms IS NOT NULL),
g AS (SELECT unnest(generate_series(min(minute), max(minute), 60000)) AS minute FROM r),
c AS (SELECT minute, count(*) AS samples FROM r WHERE signal_type = 'metric' GROUP BY minute)
SELECT g.minute, coalesce(c.samples, 0) AS samples, coalesce(c.samples, 0) = 0 AS silent
FROM g LEFT JOIN c USING (minute)
