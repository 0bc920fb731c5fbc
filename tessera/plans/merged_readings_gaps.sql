-- Silences longer than six hours between consecutive merged readings.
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
  SELECT w.pk, w.col, w.ck
  FROM w LEFT JOIN rt ON rt.pk = w.pk AND rt.ck IS NOT DISTINCT FROM w.ck LEFT JOIN pt ON pt.pk = w.pk
  WHERE NOT w.is_tomb AND isnan(w.value) IS NOT TRUE
    AND NOT (coalesce(rt.rt >= w.write_ts, false) OR coalesce(pt.pt >= w.write_ts, false))
), pairs AS (
  SELECT pk, col, lag(ck) OVER (PARTITION BY pk, col ORDER BY ck) AS gap_start, ck AS gap_end
  FROM readings
)
SELECT pk, col, timezone('UTC', gap_start) AS gap_start, timezone('UTC', gap_end) AS gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000) AS BIGINT) AS gap_minutes
FROM pairs
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 21600000000
