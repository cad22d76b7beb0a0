-- Signed gap between the text timestamp and epoch milliseconds, when within 500 ms.
WITH t AS (
  SELECT signal_type, timestamp_ms,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}(Z|[+]00:00)')
           THEN epoch_ms(try_strptime(left(timestamp, 23), '%Y-%m-%dT%H:%M:%S.%g'))
         WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN epoch_ms(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'))
    END AS text_ms
  FROM telemetry)
SELECT signal_type,
       CASE WHEN abs(text_ms - timestamp_ms) <= 500 THEN text_ms - timestamp_ms END AS gap,
       count(*) AS rows
FROM t GROUP BY ALL
