-- Per Bronze NDJSON file: good, bad and blank lines.
WITH l AS (
  SELECT file_path,
         CASE WHEN regexp_full_match(text, '\s*') THEN 'blank'
              WHEN coalesce(json_valid(text) AND json_type(try_cast(text AS JSON)) = 'OBJECT', false) THEN 'good'
              ELSE 'bad' END AS status
  FROM bronze_lines WHERE starts_with(file_path, 'bronze/') AND ends_with(file_path, '.json'))
SELECT file_path, nullif(regexp_extract(file_path, '(^|/)signal_type=([^/]+)/', 2), '') AS signal_type,
       count(*) FILTER (WHERE status = 'good') AS rows_ingested,
       count(*) FILTER (WHERE status = 'bad') AS bad_lines,
       count(*) FILTER (WHERE status = 'blank') AS blank_lines
FROM l GROUP BY file_path
