-- Experiments with more kills than the mean over experiments with any kill.
WITH k AS (SELECT experiment_id, count(*) AS kills FROM telemetry
           WHERE event_type = 'subprocess_kill' AND experiment_id IS NOT NULL GROUP BY experiment_id)
SELECT experiment_id, kills, (SELECT avg(kills) FROM k) AS avg_kills
FROM k WHERE kills > (SELECT avg(kills) FROM k)
