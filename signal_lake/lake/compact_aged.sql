-- Aged, refined Bronze NDJSON files with their JSON-object line counts.
WITH c AS (
  SELECT b.path FROM lake_files b
  WHERE regexp_full_match(b.path, 'bronze/.+[.]json')
    AND epoch_ms(b.modified_at) < epoch_ms(TIMESTAMPTZ '2026-03-30 00:00:00+00') - 3600000
    AND EXISTS (SELECT 1 FROM lake_files s
                WHERE s.path = 'silver/' || regexp_extract(b.path, '^bronze/(.+)[.]json$', 1) || '.parquet'))
SELECT c.path AS source_path, regexp_replace(c.path, '[.]json$', '.parquet') AS target_path,
       count(l.file_path) FILTER (WHERE coalesce(json_valid(l.text) AND json_type(try_cast(l.text AS JSON)) = 'OBJECT', false)) AS rows
FROM c LEFT JOIN bronze_lines l ON l.file_path = c.path
GROUP BY c.path
