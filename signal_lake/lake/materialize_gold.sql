-- Row counts of both Gold aggregates built from all telemetry.
SELECT 'experiment_summaries' AS gold_table, count(*) AS row_count
FROM (SELECT DISTINCT experiment_id, scenario FROM telemetry WHERE event_type IS NOT NULL)
UNION ALL
SELECT 'phase_timings', count(*) FROM telemetry WHERE event_type = 'PHASE_COMPLETE'
