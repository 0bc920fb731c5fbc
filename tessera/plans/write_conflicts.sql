-- Cells written twice at one write_ts with different values.
WITH c AS (
  SELECT pk, ck, col, write_ts, count(DISTINCT value) AS n_values,
         max(value) AS chosen
  FROM cell_dump WHERE kind = 'cell' GROUP BY pk, ck, col, write_ts
  HAVING count(DISTINCT value) >= 2
), newest AS (
  SELECT pk, ck, col, max(write_ts) AS newest_ts FROM cell_dump
  WHERE kind IN ('cell', 'tombstone') GROUP BY pk, ck, col
)
SELECT c.pk, timezone('UTC', c.ck) AS ck, c.col, c.write_ts, CAST(c.n_values AS INTEGER) AS n_values,
       c.chosen, n.newest_ts > c.write_ts AS superseded
FROM c JOIN newest n ON n.pk = c.pk AND n.ck IS NOT DISTINCT FROM c.ck AND n.col IS NOT DISTINCT FROM c.col
