-- Account pairs following each other, with each direction's greatest weight.
WITH n AS (SELECT DISTINCT node_id FROM graph_nodes),
f AS (
  SELECT e.src, e.dst, max(e.weight) AS w
  FROM (SELECT DISTINCT * FROM graph_edges) e
  JOIN n s ON s.node_id = e.src JOIN n d ON d.node_id = e.dst
  WHERE e.rel = 'FOLLOWS' AND e.src <> e.dst GROUP BY 1, 2
)
SELECT x.src AS a, x.dst AS b, x.w AS w_ab, y.w AS w_ba
FROM f x JOIN f y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
