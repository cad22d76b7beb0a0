-- trace_id and attempt promoted from raw JSON objects that carry a trace_id.
SELECT signal_type, timestamp_ms,
       json_extract_string(raw, '$.trace_id') AS trace_id,
       CASE WHEN json_type(raw, '$.attempt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(raw, '$.attempt') AS BIGINT) END AS attempt
FROM telemetry
WHERE json_valid(raw) AND json_type(raw) = 'OBJECT' AND json_exists(raw, '$.trace_id')
