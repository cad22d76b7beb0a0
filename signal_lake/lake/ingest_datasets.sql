-- Per name, the last manifest entry whose file exists, with its non-blank line count.
WITH c AS (SELECT data_file, count(*) FILTER (WHERE NOT regexp_full_match(text, '\s*')) AS lines
           FROM dataset_lines GROUP BY data_file),
e AS (SELECT m.position, m.name, m.data_file, c.lines,
             row_number() OVER (PARTITION BY m.name ORDER BY m.position DESC) AS rn
      FROM dataset_manifest m JOIN c USING (data_file))
SELECT name, data_file, lines AS line_count FROM e WHERE rn = 1
