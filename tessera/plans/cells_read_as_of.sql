-- Live cells as a read at 2026-02-08T00:00:00Z (1770508800000000 us) sees them.
WITH src AS (SELECT * FROM cell_dump WHERE write_ts <= 1770508800000000),
d AS (
  SELECT pk, ck, col, write_ts, kind = 'tombstone' AS is_tomb, value, ttl
  FROM src WHERE kind IN ('cell', 'tombstone')
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY pk, ck, col
      ORDER BY write_ts DESC, is_tomb DESC,
               CASE WHEN isnan(value) THEN 1 ELSE 0 END DESC, value DESC, ttl DESC NULLS LAST) AS rn
    FROM d) t
  WHERE rn = 1
), rt AS (
  SELECT pk, ck, max(write_ts) AS rt FROM src WHERE kind = 'row_tombstone' GROUP BY pk, ck
), pt AS (
  SELECT pk, max(write_ts) AS pt FROM src WHERE kind = 'partition_tombstone' GROUP BY pk
)
SELECT w.pk, timezone('UTC', w.ck) AS ck, w.col, w.value, w.write_ts
FROM w LEFT JOIN rt ON rt.pk = w.pk AND rt.ck IS NOT DISTINCT FROM w.ck LEFT JOIN pt ON pt.pk = w.pk
WHERE NOT w.is_tomb
  AND NOT (coalesce(rt.rt >= w.write_ts, false) OR coalesce(pt.pt >= w.write_ts, false))
  AND (w.ttl IS NULL OR w.write_ts + CAST(w.ttl AS BIGINT) * 1000000 > 1770508800000000)
