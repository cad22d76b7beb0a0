-- Pods mapped to workloads by dropping the two generated suffixes, counted per namespace.
WITH p AS (
  SELECT namespace, regexp_replace(pod, '^\s+|\s+$', '', 'g') AS name FROM telemetry WHERE pod IS NOT NULL),
w AS (
  SELECT namespace, name,
         lower(CASE WHEN len(string_split(name, '-')) >= 3
                    THEN array_to_string(string_split(name, '-')[1:len(string_split(name, '-')) - 2], '-')
                    ELSE name END) AS workload
  FROM p)
SELECT namespace, workload, count(*) AS rows, count(DISTINCT name) AS pods, max(length(name)) AS max_name_len
FROM w GROUP BY ALL
