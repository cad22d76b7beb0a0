-- Kept and expired rows per signal kind under 30-day retention at 2026-03-30T00:00:00Z.
WITH t AS (
  SELECT signal_type,
         coalesce(timestamp_ms,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}(Z|[+]00:00)')
                  THEN epoch_ms(try_strptime(left(timestamp, 23), '%Y-%m-%dT%H:%M:%S.%g'))
                WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN epoch_ms(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) END) AS t
  FROM telemetry)
SELECT signal_type,
       count(*) FILTER (WHERE NOT coalesce(t < epoch_ms(TIMESTAMPTZ '2026-02-28 00:00:00+00'), false)) AS kept,
       count(*) FILTER (WHERE coalesce(t < epoch_ms(TIMESTAMPTZ '2026-02-28 00:00:00+00'), false)) AS expired
FROM t GROUP BY signal_type
