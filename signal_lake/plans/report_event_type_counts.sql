-- Rows for each event type the reports name, zero for absent ones.
SELECT l.event_type, count(t.event_type) AS rows
FROM (VALUES ('POLL_TICK'), ('BURST_COMPLETE'), ('PHASE_COMPLETE'), ('subprocess_kill'),
             ('connectivity_lost'), ('connectivity_resumed')) AS l(event_type)
LEFT JOIN telemetry t ON t.event_type = l.event_type
GROUP BY l.event_type
