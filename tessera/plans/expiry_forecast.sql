-- Distinct expiring cell writes per expiry hour.
WITH writes AS (
  SELECT DISTINCT pk, ck, col, write_ts, value, ttl
  FROM cell_dump WHERE kind = 'cell' AND ttl IS NOT NULL
)
SELECT date_trunc('hour', make_timestamp(write_ts + CAST(ttl AS BIGINT) * 1000000)) AS expire_hour,
       count(*) AS n_writes, count(DISTINCT pk) AS n_pk
FROM writes GROUP BY 1
