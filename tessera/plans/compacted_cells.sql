-- Compacted cell table at 2026-02-15T00:00:00Z (1771113600000000 us) with a
-- ten-day tombstone grace period (864000000000 us).
WITH src AS (SELECT * FROM cell_dump ),
d AS (
  SELECT pk, ck, col, write_ts, kind = 'tombstone' AS is_tomb, value, ttl
  FROM src
  WHERE kind IN ('cell', 'tombstone')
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
), r AS (
  SELECT w.pk, w.ck, w.col, w.write_ts, w.is_tomb, w.value, w.ttl,
         NOT w.is_tomb AND (coalesce(rt.rt >= w.write_ts, false)
                            OR coalesce(pt.pt >= w.write_ts, false)) AS shadowed,
         CASE WHEN w.ttl IS NOT NULL THEN w.write_ts + CAST(w.ttl AS BIGINT) * 1000000 END AS exp_us
  FROM w LEFT JOIN rt ON rt.pk = w.pk AND rt.ck IS NOT DISTINCT FROM w.ck LEFT JOIN pt ON pt.pk = w.pk
), k AS (
  SELECT *,
         NOT is_tomb AND NOT shadowed AND (exp_us IS NULL OR exp_us > 1771113600000000) AS live,
         CASE WHEN is_tomb THEN write_ts
              WHEN NOT shadowed AND exp_us IS NOT NULL AND exp_us <= 1771113600000000 THEN exp_us
         END AS deletion_us
  FROM r
)
SELECT pk, timezone('UTC', ck) AS ck, col,
       CASE WHEN live THEN 'cell' ELSE 'tombstone' END AS kind,
       CASE WHEN live THEN value END AS value,
       write_ts,
       CASE WHEN NOT is_tomb AND exp_us IS NOT NULL THEN make_timestamp(exp_us) END AS expire_at
FROM k
WHERE live OR deletion_us > 1771113600000000 - 864000000000
UNION ALL
SELECT pk, timezone('UTC', ck), NULL, 'row_tombstone', NULL, max(write_ts), NULL
FROM src WHERE kind = 'row_tombstone' GROUP BY pk, ck
HAVING max(write_ts) > 1771113600000000 - 864000000000
UNION ALL
SELECT pk, NULL, NULL, 'partition_tombstone', NULL, max(write_ts), NULL
FROM src WHERE kind = 'partition_tombstone' GROUP BY pk
HAVING max(write_ts) > 1771113600000000 - 864000000000
