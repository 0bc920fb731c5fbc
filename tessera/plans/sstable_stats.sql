-- Per sstable file: rows, partitions, tombstones, expiring cells, write-time and ck ranges.
SELECT node, sstable, count(*) AS n_rows, count(DISTINCT pk) AS n_partitions,
       count(*) FILTER (WHERE kind <> 'cell') AS n_tombstones,
       count(ttl) AS n_expiring,
       min(write_ts) AS min_write_ts, max(write_ts) AS max_write_ts,
       timezone('UTC', min(ck)) AS min_ck, timezone('UTC', max(ck)) AS max_ck
FROM cell_dump GROUP BY node, sstable
