-- Rows per signal kind and UTC date of timestamp_ms.
SELECT signal_type, make_timestamp(timestamp_ms * 1000)::DATE AS event_date, count(*) AS row_count
FROM telemetry GROUP BY ALL
