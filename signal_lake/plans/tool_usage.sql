-- Daily use of each report tool.
SELECT CAST(started_at AS DATE) AS day, tool, count(*) AS requests,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'timeout') AS timeouts,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       coalesce(sum(rows_returned), 0) AS rows_returned
FROM query_log GROUP BY ALL
