-- Row counts by cluster and kind with cluster subtotals and a grand total.
SELECT cluster, signal_type,
       CASE grouping(cluster, signal_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS level,
       count(*) AS rows
FROM telemetry GROUP BY ROLLUP (cluster, signal_type)
