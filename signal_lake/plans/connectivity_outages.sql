-- Outages per experiment from connectivity lost and resumed events of each pod.
WITH e AS (SELECT DISTINCT * FROM telemetry
           WHERE event_type IN ('connectivity_lost', 'connectivity_resumed')
             AND experiment_id IS NOT NULL AND pod IS NOT NULL AND timestamp_ms IS NOT NULL),
n AS (SELECT experiment_id, event_type, timestamp_ms,
             lead(event_type) OVER w AS next_type, lead(timestamp_ms) OVER w AS next_ms
      FROM e WINDOW w AS (PARTITION BY experiment_id, pod
                          ORDER BY timestamp_ms, CASE WHEN event_type = 'connectivity_resumed' THEN 1 ELSE 0 END))
SELECT experiment_id,
       count(*) FILTER (WHERE next_type = 'connectivity_resumed') AS outages,
       coalesce(sum(next_ms - timestamp_ms) FILTER (WHERE next_type = 'connectivity_resumed'), 0) AS down_ms,
       count(*) FILTER (WHERE next_type IS DISTINCT FROM 'connectivity_resumed') AS open_losses
FROM n WHERE event_type = 'connectivity_lost'
GROUP BY experiment_id
