-- p50 at position n div 2 and p99 at floor(0.99 n) of sorted durations per tool, in seconds.
WITH v AS (SELECT tool, duration_ms,
                  row_number() OVER (PARTITION BY tool ORDER BY duration_ms) - 1 AS pos,
                  count(*) OVER (PARTITION BY tool) AS n
           FROM query_log WHERE duration_ms IS NOT NULL)
SELECT tool, max(n) AS count,
       max(duration_ms) FILTER (WHERE pos = n // 2) / 1000.0 AS p50_secs,
       max(duration_ms) FILTER (WHERE pos = (n * 99) // 100) / 1000.0 AS p99_secs,
       max(duration_ms) / 1000.0 AS max_secs
FROM v GROUP BY tool
