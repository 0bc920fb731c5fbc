-- The twenty busiest keys per day with their share of the day's keyed commands.
WITH c AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, db, key, count(*) AS n_cmds
  FROM kv_commands WHERE key IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_cmds DESC, db, key) AS rank,
         sum(n_cmds) OVER (PARTITION BY day) AS day_cmds
  FROM c
)
SELECT day, rank, db, key, n_cmds, n_cmds / day_cmds AS share FROM r WHERE rank <= 20
