-- In- and out-degree per node and relationship type over distinct (src, dst, rel).
WITH n AS (SELECT DISTINCT node_id FROM graph_nodes),
r AS (
  SELECT DISTINCT e.src, e.dst, e.rel FROM graph_edges e
  JOIN n s ON s.node_id = e.src JOIN n d ON d.node_id = e.dst
), ends AS (
  SELECT src AS node_id, rel, 1 AS o, 0 AS i FROM r
  UNION ALL SELECT dst, rel, 0, 1 FROM r
)
SELECT node_id, rel, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree
FROM ends GROUP BY 1, 2
