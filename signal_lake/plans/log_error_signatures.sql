-- Log messages grouped by signature (digits masked, white space collapsed) and level.
SELECT left(trim(regexp_replace(regexp_replace(message, '[0-9]+', '#', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')), 200) AS signature,
       level, count(*) AS rows, max(length(message)) AS longest
FROM telemetry WHERE signal_type = 'log' AND message IS NOT NULL
GROUP BY ALL
