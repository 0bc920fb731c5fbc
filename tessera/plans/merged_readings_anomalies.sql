-- Merged readings more than three population deviations from their device/column mean.
WITH d AS (
  SELECT pk, ck, col, write_ts, kind = 'tombstone' AS is_tomb, value
  FROM cell_dump
  WHERE kind IN ('cell', 'tombstone')
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY pk, ck, col
      ORDER BY write_ts DESC, is_tomb DESC,
               CASE WHEN isnan(value) THEN 1 ELSE 0 END DESC, value DESC) AS rn
    FROM d) t
  WHERE rn = 1
), rt AS (
  SELECT pk, ck, max(write_ts) AS rt FROM cell_dump WHERE kind = 'row_tombstone' GROUP BY pk, ck
), pt AS (
  SELECT pk, max(write_ts) AS pt FROM cell_dump WHERE kind = 'partition_tombstone' GROUP BY pk
), readings AS (
  SELECT w.pk, w.col, timezone('UTC', w.ck) AS ck, w.value
  FROM w LEFT JOIN rt ON rt.pk = w.pk AND rt.ck IS NOT DISTINCT FROM w.ck LEFT JOIN pt ON pt.pk = w.pk
  WHERE NOT w.is_tomb AND isnan(w.value) IS NOT TRUE
    AND NOT (coalesce(rt.rt >= w.write_ts, false) OR coalesce(pt.pt >= w.write_ts, false))
), stats AS (
  SELECT pk, col, avg(value) AS mean, stddev_pop(value) AS dev
  FROM readings GROUP BY pk, col HAVING count(*) >= 10 AND stddev_pop(value) > 0
)
SELECT r.pk, r.col, r.ck, r.value, (r.value - s.mean) / s.dev AS z
FROM readings r JOIN stats s ON s.pk = r.pk AND s.col IS NOT DISTINCT FROM r.col
WHERE abs(r.value - s.mean) > 3 * s.dev
