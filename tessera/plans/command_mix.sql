-- Hourly command mix with sampled execution times.
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour_start, upper(cmd) AS cmd,
       count(*) AS n_cmds, count(dur_us) AS n_timed,
       avg(dur_us) AS avg_dur_us, max(dur_us) AS max_dur_us
FROM kv_commands GROUP BY 1, 2
