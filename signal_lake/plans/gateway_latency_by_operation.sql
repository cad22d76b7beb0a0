-- p50 at position n div 2 and p99 at floor(0.99 n) of gateway request times per operation, in seconds.
WITH v AS (SELECT gw_operation, gw_request_duration_ms AS ms,
                  row_number() OVER (PARTITION BY gw_operation ORDER BY gw_request_duration_ms) - 1 AS pos,
                  count(*) OVER (PARTITION BY gw_operation) AS n
           FROM telemetry WHERE gw_request_duration_ms IS NOT NULL)
SELECT gw_operation, max(n) AS count,
       max(ms) FILTER (WHERE pos = n // 2) / 1000.0 AS p50_secs,
       max(ms) FILTER (WHERE pos = (n * 99) // 100) / 1000.0 AS p99_secs,
       max(ms) / 1000.0 AS max_secs
FROM v GROUP BY gw_operation
