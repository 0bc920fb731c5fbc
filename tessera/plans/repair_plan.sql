-- Writes held by some replicas of their partition but missing on others.
WITH reps AS (SELECT pk, list_sort(list(DISTINCT node)) AS replicas FROM cell_dump GROUP BY pk),
writes AS (
  SELECT pk, ck, col, kind, write_ts, value, list_sort(list(DISTINCT node)) AS have_nodes
  FROM cell_dump GROUP BY pk, ck, col, kind, write_ts, value
)
SELECT w.pk, timezone('UTC', w.ck) AS ck, w.col, w.kind, w.write_ts, w.value, w.have_nodes,
       list_sort(list_filter(r.replicas, lambda x: NOT list_contains(w.have_nodes, x))) AS missing_nodes
FROM writes w JOIN reps r ON r.pk = w.pk
WHERE len(list_filter(r.replicas, lambda x: NOT list_contains(w.have_nodes, x))) > 0
