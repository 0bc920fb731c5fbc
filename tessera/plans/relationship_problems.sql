-- Problems of every distinct relationship record.
WITH n AS (SELECT DISTINCT node_id FROM graph_nodes),
e AS (
  SELECT edge_id, count(*) AS n_rows, any_value(src) AS src, any_value(dst) AS dst,
         any_value(rel) AS rel
  FROM graph_edges GROUP BY edge_id
), f AS (
  SELECT e.*, min(edge_id) OVER (PARTITION BY src, dst, rel) AS first_id,
         src IN (SELECT node_id FROM n) AS src_ok, dst IN (SELECT node_id FROM n) AS dst_ok
  FROM e
)
SELECT edge_id, 'dangling_src' AS problem, rel FROM f WHERE NOT src_ok
UNION ALL SELECT edge_id, 'dangling_dst', rel FROM f WHERE NOT dst_ok
UNION ALL SELECT edge_id, 'self_loop', rel FROM f WHERE src = dst
UNION ALL SELECT edge_id, 'repeated_row', rel FROM f WHERE n_rows > 1
UNION ALL SELECT edge_id, 'duplicate', rel FROM f WHERE edge_id > first_id
