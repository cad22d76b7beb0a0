-- Bronze NDJSON files without a refined Silver copy in the listing.
SELECT b.path, b.size_bytes, b.modified_at
FROM lake_files b
WHERE regexp_full_match(b.path, 'bronze/.+[.]json')
  AND NOT EXISTS (SELECT 1 FROM lake_files s
                  WHERE s.path = 'silver/' || regexp_extract(b.path, '^bronze/(.+)[.]json$', 1) || '.parquet')
