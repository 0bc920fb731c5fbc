-- Relationships whose ends are nodes, one row per edge id, with end labels.
WITH n AS (SELECT node_id, any_value(label) AS label FROM graph_nodes GROUP BY node_id),
e AS (SELECT DISTINCT * FROM graph_edges)
SELECT e.edge_id, e.src, e.dst, e.rel, e.weight, timezone('UTC', e.created_at) AS created_at,
       s.label AS src_label, d.label AS dst_label
FROM e JOIN n s ON s.node_id = e.src JOIN n d ON d.node_id = e.dst
