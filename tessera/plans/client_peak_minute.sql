-- Busiest minute per client connection.
WITH m AS (
  SELECT client, date_trunc('minute', timezone('UTC', ts)) AS minute, count(*) AS n
  FROM kv_commands GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY client ORDER BY n DESC, minute) AS rn,
         sum(n) OVER (PARTITION BY client) AS n_cmds,
         count(*) OVER (PARTITION BY client) AS active_minutes
  FROM m
)
SELECT client, minute AS peak_minute, n AS peak_cmds, CAST(n_cmds AS BIGINT) AS n_cmds,
       active_minutes
FROM r WHERE rn = 1
