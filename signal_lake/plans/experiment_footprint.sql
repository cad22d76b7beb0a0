-- Distinct pods, nodes, scenarios and clusters per experiment.
SELECT experiment_id, count(*) AS rows, count(DISTINCT pod) AS pods, count(DISTINCT node) AS nodes,
       count(DISTINCT scenario) AS scenarios, count(DISTINCT cluster) AS clusters
FROM telemetry GROUP BY experiment_id
