-- Daily late and early writes relative to the clustering time.
WITH writes AS (
  SELECT DISTINCT pk, ck, col, write_ts, value
  FROM cell_dump WHERE kind = 'cell' AND ck IS NOT NULL
)
SELECT CAST(timezone('UTC', ck) AS DATE) AS day, count(*) AS n_writes,
       count(*) FILTER (WHERE write_ts - epoch_us(ck) > 600000000) AS n_late,
       count(*) FILTER (WHERE write_ts - epoch_us(ck) < 0) AS n_ahead,
       CAST(floor(max(write_ts - epoch_us(ck)) / 1000000) AS BIGINT) AS max_delay_s
FROM writes GROUP BY 1
