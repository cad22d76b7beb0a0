-- Rows and distinct rows (over all columns) per experiment and signal kind.
WITH d AS (SELECT *, count(*) AS copies FROM telemetry GROUP BY ALL)
SELECT experiment_id, signal_type, sum(copies) AS rows, count(*) AS distinct_rows
FROM d GROUP BY ALL
