-- Non-blank Bronze NDJSON lines that are not one JSON object.
SELECT file_path, line_no, nullif(regexp_extract(file_path, '(^|/)signal_type=([^/]+)/', 2), '') AS signal_type, text
FROM bronze_lines
WHERE starts_with(file_path, 'bronze/') AND ends_with(file_path, '.json')
  AND NOT regexp_full_match(text, '\s*')
  AND NOT coalesce(json_valid(text) AND json_type(try_cast(text AS JSON)) = 'OBJECT', false)
