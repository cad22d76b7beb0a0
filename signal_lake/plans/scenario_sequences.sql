-- Scenarios in order of first appearance and first and last event types, per experiment.
WITH r AS (SELECT * FROM telemetry WHERE experiment_id IS NOT NULL AND timestamp_ms IS NOT NULL),
f AS (SELECT experiment_id, scenario, min(timestamp_ms) AS t FROM r WHERE scenario IS NOT NULL GROUP BY ALL),
s AS (SELECT experiment_id, list(scenario ORDER BY t, scenario) AS scenarios FROM f GROUP BY experiment_id),
e AS (SELECT experiment_id,
             first(event_type ORDER BY timestamp_ms, event_type) FILTER (WHERE event_type IS NOT NULL) AS first_event,
             first(event_type ORDER BY timestamp_ms DESC, event_type) FILTER (WHERE event_type IS NOT NULL) AS last_event
      FROM r GROUP BY experiment_id)
SELECT e.experiment_id, coalesce(s.scenarios, []::VARCHAR[]) AS scenarios,
       array_to_string(coalesce(s.scenarios, []::VARCHAR[]), ', ') AS scenario_list, first_event, last_event
FROM e LEFT JOIN s USING (experiment_id)
