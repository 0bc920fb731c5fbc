-- Usage per database and key namespace.
SELECT db, split_part(key, ':', 1) AS namespace, count(*) AS n_cmds,
       count(DISTINCT key) AS n_keys, count(DISTINCT client) AS n_clients,
       count(*) FILTER (WHERE upper(cmd) NOT IN ('GET', 'HGET')) AS n_writes,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM kv_commands WHERE key IS NOT NULL GROUP BY 1, 2
