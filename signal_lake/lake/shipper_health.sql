-- Per shipper and signal kind: files, line outcomes, late lines and the bad-line share.
WITH l AS (
  SELECT b.file_path,
         nullif(regexp_extract(b.file_path, '^bronze/([^/]+)/', 1), '') AS shipper,
         nullif(regexp_extract(b.file_path, '(^|/)signal_type=([^/]+)/', 2), '') AS signal_type,
         CASE WHEN regexp_full_match(b.text, '\s*') THEN 'blank'
              WHEN coalesce(json_valid(b.text) AND json_type(try_cast(b.text AS JSON)) = 'OBJECT', false) THEN 'good'
              ELSE 'bad' END AS status,
         epoch_ms(f.modified_at) AS landed,
         CASE WHEN coalesce(json_valid(b.text) AND json_type(try_cast(b.text AS JSON)) = 'OBJECT', false)
                   AND json_type(try_cast(b.text AS JSON), '$.timestamp_ms') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(b.text, '$.timestamp_ms') AS BIGINT) END AS ev
  FROM bronze_lines b LEFT JOIN lake_files f ON f.path = b.file_path
  WHERE starts_with(b.file_path, 'bronze/') AND ends_with(b.file_path, '.json'))
SELECT shipper, signal_type, count(DISTINCT file_path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE status = 'good') AS good_lines,
       count(*) FILTER (WHERE status = 'bad') AS bad_lines,
       count(*) FILTER (WHERE status = 'blank') AS blank_lines,
       count(*) FILTER (WHERE landed - ev > 21600000) AS late_lines,
       (count(*) FILTER (WHERE status = 'bad'))::DOUBLE / count(*) AS bad_share
FROM l GROUP BY shipper, signal_type
