-- Pods reachable from the hot gateway pod along forwarded flows, with the least number of hops.
WITH RECURSIVE e AS (
  SELECT DISTINCT src_pod, dst_pod FROM telemetry
  WHERE signal_type = 'flow' AND verdict = 'FORWARDED' AND src_pod IS NOT NULL AND dst_pod IS NOT NULL),
walk(pod, hops) AS (
  SELECT dst_pod, 1 FROM e WHERE src_pod = 'token-gateway-7f9c5d8b44-hx2lq'
  UNION
  SELECT e.dst_pod, walk.hops + 1 FROM walk JOIN e ON e.src_pod = walk.pod WHERE walk.hops < 64)
SELECT pod, min(hops) AS hops FROM walk GROUP BY pod
