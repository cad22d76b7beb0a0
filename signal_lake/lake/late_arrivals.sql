-- Per signal kind: lines of listed files, lines with an integer event time, and lines landed over six hours late.
WITH l AS (
  SELECT nullif(regexp_extract(b.file_path, '(^|/)signal_type=([^/]+)/', 2), '') AS signal_type,
         epoch_ms(f.modified_at) AS landed,
         CASE WHEN coalesce(json_valid(b.text) AND json_type(try_cast(b.text AS JSON)) = 'OBJECT', false)
                   AND json_type(try_cast(b.text AS JSON), '$.timestamp_ms') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(b.text, '$.timestamp_ms') AS BIGINT) END AS ev
  FROM bronze_lines b JOIN lake_files f ON f.path = b.file_path)
SELECT signal_type, count(*) AS lines, count(ev) AS timed_lines,
       count(*) FILTER (WHERE landed - ev > 21600000) AS late_lines, max(landed - ev) AS max_lag_ms
FROM l GROUP BY signal_type
