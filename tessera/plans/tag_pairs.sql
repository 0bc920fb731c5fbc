-- Tag pairs sharing posts, with counts and lift.
WITH n AS (SELECT DISTINCT node_id FROM graph_nodes),
t AS (
  SELECT DISTINCT e.src AS post, e.dst AS tag FROM graph_edges e
  JOIN n s ON s.node_id = e.src JOIN n d ON d.node_id = e.dst
  WHERE e.rel = 'TAGGED'
), nt AS (SELECT tag, count(*) AS c FROM t GROUP BY tag),
p AS (SELECT count(DISTINCT post) AS p FROM t),
pairs AS (
  SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS n_posts
  FROM t x JOIN t y ON x.post = y.post AND x.tag < y.tag GROUP BY 1, 2
)
SELECT tag_a, tag_b, n_posts, n_posts * (SELECT p FROM p) / (a.c * b.c) AS lift
FROM pairs JOIN nt a ON a.tag = tag_a JOIN nt b ON b.tag = tag_b
