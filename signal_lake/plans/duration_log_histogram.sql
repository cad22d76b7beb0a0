-- Gateway requests per power-of-ten band of their duration.
WITH b AS (
  SELECT gw_request_duration_ms AS ms,
         CASE WHEN gw_request_duration_ms >= 1 THEN length(CAST(gw_request_duration_ms AS VARCHAR)) - 1 ELSE -1 END AS band
  FROM telemetry WHERE gw_request_duration_ms IS NOT NULL)
SELECT band,
       CASE WHEN band >= 0 THEN pow(10, band) END AS lower_ms,
       CASE WHEN band >= 0 THEN pow(10, band + 1) END AS upper_ms,
       count(*) AS requests,
       CASE WHEN band >= 0 THEN round(avg(log10(ms)) FILTER (WHERE ms >= 1), 3) END AS mean_log10
FROM b GROUP BY band
