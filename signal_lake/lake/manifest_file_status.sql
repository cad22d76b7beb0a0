-- Every manifest entry with existence, non-blank lines and whether a later existing entry replaces it.
WITH c AS (SELECT data_file, count(*) FILTER (WHERE NOT regexp_full_match(text, '\s*')) AS lines
           FROM dataset_lines GROUP BY data_file),
e AS (SELECT m.position, m.name, m.data_file, c.data_file IS NOT NULL AS exists, coalesce(c.lines, 0) AS lines
      FROM dataset_manifest m LEFT JOIN c USING (data_file))
SELECT position, name, data_file, exists, lines,
       EXISTS (SELECT 1 FROM e l WHERE l.name = e.name AND l.position > e.position AND l.exists) AS superseded
FROM e
