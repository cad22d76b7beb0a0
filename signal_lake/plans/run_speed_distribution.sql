-- Position of each run's duration among runs of the same requested pod count.
-- Ties are numbered by experiment and scenario, as the job does.
SELECT experiment_id, scenario, pods_requested, elapsed_ms,
       row_number() OVER w2 AS row_num,
       dense_rank() OVER w1 AS dense_rank,
       percent_rank() OVER w1 AS pct_rank,
       cume_dist() OVER w1 AS cume,
       ntile(4) OVER w2 AS quartile
FROM telemetry
WHERE signal_type = 'experiment_result' AND elapsed_ms IS NOT NULL
WINDOW w1 AS (PARTITION BY pods_requested ORDER BY elapsed_ms),
       w2 AS (PARTITION BY pods_requested ORDER BY elapsed_ms, experiment_id NULLS LAST, scenario NULLS LAST)
