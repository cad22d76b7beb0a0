-- How long each Silver batch's files waited from landing until Gold with them was published.
WITH b AS (SELECT DISTINCT batch_id, file_path FROM silver_batches),
a AS (
  SELECT batch_id, count(*) AS files, min(modified_at) AS first_landed_at, max(modified_at) AS last_landed_at
  FROM b LEFT JOIN lake_files ON path = file_path GROUP BY batch_id),
p AS (SELECT batch_id, min(published_at) AS published_at FROM gold_versions GROUP BY batch_id)
SELECT a.*, published_at, (epoch_us(published_at) - epoch_us(first_landed_at)) / 1e6 AS longest_lag_secs,
       (epoch_us(published_at) - epoch_us(last_landed_at)) / 1e6 AS shortest_lag_secs
FROM a LEFT JOIN p USING (batch_id)
