-- Tombstone load per partition and node.
SELECT pk, node, n_rows, n_tombstones, n_expiring,
       n_tombstones / n_rows AS ratio,
       n_tombstones / n_rows > 0.1 AND n_tombstones >= 10 AS heavy
FROM (
  SELECT pk, node, count(*) AS n_rows,
         count(*) FILTER (WHERE kind IN ('tombstone', 'row_tombstone', 'partition_tombstone')) AS n_tombstones,
         count(*) FILTER (WHERE kind = 'cell' AND ttl IS NOT NULL) AS n_expiring
  FROM cell_dump GROUP BY pk, node) t
