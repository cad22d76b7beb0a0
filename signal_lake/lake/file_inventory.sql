-- The lake's files with tier, extension, size, age at 2026-03-30T00:00:00Z and compaction eligibility.
WITH f AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM lake_files)
SELECT path,
       CASE WHEN split_part(path, '/', 1) IN ('bronze', 'silver', 'gold') THEN split_part(path, '/', 1) END AS tier,
       CASE WHEN contains(name, '.') THEN regexp_extract(name, '[.]([^.]*)$', 1) END AS extension,
       size_bytes,
       epoch_ms(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_ms(modified_at) AS age_ms,
       (regexp_full_match(path, 'bronze/.+[.]json')
        AND epoch_ms(modified_at) < epoch_ms(TIMESTAMPTZ '2026-03-30 00:00:00+00') - 3600000
        AND EXISTS (SELECT 1 FROM lake_files s
                    WHERE s.path = 'silver/' || regexp_extract(f.path, '^bronze/(.+)[.]json$', 1) || '.parquet')) AS compactable
FROM f
