"""Graph jobs against plain single-machine versions of the same algorithms."""

from __future__ import annotations

import heapq
import os
import threading
from collections import Counter, defaultdict, deque

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.operators.iterate import materialize, store
from tessera.plans import graph

from helpers import norm, spark_rows


class G:
    def __init__(self, data_dir):
        nodes = pq.read_table(os.path.join(data_dir, "graph_nodes.parquet")).to_pylist()
        edges = pq.read_table(os.path.join(data_dir, "graph_edges.parquet")).to_pylist()
        self.nodes = {}
        for n in nodes:
            self.nodes.setdefault(n["node_id"], n)
        seen = {}
        for e in edges:
            seen.setdefault(e["edge_id"], e)
        self.rels = [e for e in seen.values() if e["src"] in self.nodes and e["dst"] in self.nodes]
        self.persons = sorted(k for k, n in self.nodes.items() if n["label"] == "Person")
        self.F = sorted({(e["src"], e["dst"]) for e in self.rels
                         if e["rel"] == "FOLLOWS" and e["src"] != e["dst"]})
        self.out = defaultdict(set)
        self.inn = defaultdict(set)
        for s, d in self.F:
            self.out[s].add(d)
            self.inn[d].add(s)

    def top_followed(self, k):
        return sorted(self.inn, key=lambda v: (-len(self.inn[v]), v))[:k]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, G(data_dir)


def bfs(adj, sources, limit=None):
    dist = {s: 0 for s in sources}
    q = deque(sources)
    while q:
        u = q.popleft()
        if limit is not None and dist[u] == limit:
            continue
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def test_k_hop_reach(spark, case):
    data_dir, g = case
    per_seed = [bfs(g.out, [s], 3) for s in g.top_followed(3)]
    nodes = set().union(*[set(d) for d in per_seed])
    want = sorted((v, min(d[v] for d in per_seed if v in d), sum(v in d for d in per_seed))
                  for v in nodes)
    assert spark_rows(graph.k_hop_reach_query(spark, data_dir)) == want


def test_shortest_hops(spark, case):
    data_dir, g = case
    d = bfs(g.inn, g.top_followed(1))
    assert spark_rows(graph.shortest_hops(spark, data_dir)) == sorted(d.items())


def test_weighted_shortest_paths(spark, case):
    data_dir, g = case
    cost = {}
    for e in g.rels:
        if e["rel"] == "FOLLOWS" and e["src"] != e["dst"]:
            c = 1 - e["weight"] if e["weight"] is not None else 1.0
            k = (e["src"], e["dst"])
            cost[k] = min(cost.get(k, c), c)
    adj = defaultdict(list)
    for (s, d), c in cost.items():
        adj[s].append((d, c))
    src = g.top_followed(1)[0]
    dist = {src: 0.0}
    heap = [(0.0, src)]
    while heap:
        du, u = heapq.heappop(heap)
        if du > dist[u]:
            continue
        for v, c in adj[u]:
            if du + c < dist.get(v, float("inf")):
                dist[v] = du + c
                heapq.heappush(heap, (du + c, v))
    got = spark_rows(graph.weighted_shortest_paths(spark, data_dir), digits=6)
    assert got == sorted((v, norm(d, 6)) for v, d in dist.items())


def test_connected_components(spark, case):
    data_dir, g = case
    parent = {v: v for v in g.nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in g.rels:
        a, b = find(e["src"]), find(e["dst"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = {v: find(v) for v in g.nodes}
    smallest = {}
    for v, c in comp.items():
        smallest[c] = min(smallest.get(c, v), v)
    size = Counter(comp.values())
    want = sorted((v, smallest[comp[v]], size[comp[v]]) for v in g.nodes)
    assert spark_rows(graph.connected_components_query(spark, data_dir)) == want


def test_strongly_connected_components(spark, case):
    data_dir, g = case
    persons = set(g.persons)
    adj = {v: [w for w in g.out[v] if w in persons] for v in persons}
    index, low, on, stack, comp, counter = {}, {}, set(), [], {}, [0]
    for root in sorted(persons):
        if root in index:
            continue
        work = [(root, iter(adj[root]))]
        index[root] = low[root] = counter[0]
        counter[0] += 1
        stack.append(root)
        on.add(root)
        while work:
            v, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on.add(w)
                    work.append((w, iter(adj[w])))
                    advanced = True
                    break
                if w in on:
                    low[v] = min(low[v], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    on.discard(w)
                    members.append(w)
                    if w == v:
                        break
                for w in members:
                    comp[w] = (min(members), len(members))
    want = sorted((v, c, n) for v, (c, n) in comp.items())
    assert spark_rows(graph.strongly_connected_components_query(spark, data_dir)) == want


def pagerank_power_iteration(g, d=0.85):
    idx = {v: i for i, v in enumerate(g.persons)}
    n = len(idx)
    arcs = [(idx[s], idx[t]) for s, t in g.F if s in idx and t in idx]
    outdeg = np.zeros(n)
    for s, _ in arcs:
        outdeg[s] += 1
    src = np.array([s for s, _ in arcs], dtype=int)
    dst = np.array([t for _, t in arcs], dtype=int)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        contrib = np.zeros(n)
        np.add.at(contrib, dst, r[src] / outdeg[src])
        dangling = r[outdeg == 0].sum()
        new = (1 - d) / n + d * (contrib + dangling / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return {v: r[i] for v, i in idx.items()}


def test_pagerank(spark, case):
    data_dir, g = case
    want = pagerank_power_iteration(g)
    got = {r["node_id"]: r["rank"] for r in graph.pagerank_query(spark, data_dir).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    worst = max(abs(got[v] - want[v]) / want[v] for v in want)
    assert worst < 1e-4


def test_pagerank_rounds_leave_arcs_in_place(spark, monkeypatch):
    plans = []

    def recorded(df):
        out = materialize(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(graph, "materialize", recorded)
    # A made-up ring of four accounts: all rank alike.
    arcs = spark.createDataFrame([(i, (i + 1) % 4) for i in range(4)], "src long, dst long")
    ranks = graph.pagerank(spark.range(4).withColumnRenamed("id", "node_id"), arcs)
    assert [round(r["rank"], 9) for r in ranks.collect()] == [0.25] * 4
    rounds = plans[-5:]
    assert all("InMemoryTableScan [src" in p for p in rounds)


def test_pagerank_writes_ranks_once_in_several_rounds(spark, monkeypatch):
    written = []

    def recorded(df):
        written.append(df.columns)
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", recorded)
    # A made-up ring of four accounts: no rank changes in the first five rounds.
    arcs = spark.createDataFrame([(i, (i + 1) % 4) for i in range(4)], "src long, dst long")
    ranks = graph.pagerank(spark.range(4).withColumnRenamed("id", "node_id"), arcs, check_every=5)
    assert ranks.count() == 4
    assert len(written) == 1


def test_influencers(spark, case):
    data_dir, g = case
    ranks = pagerank_power_iteration(g)
    cand = [v for v in g.persons if g.nodes[v]["is_bot"] is not True]
    top = sorted(cand, key=lambda v: (-ranks[v], v))[:20]
    got = graph.influencers_topk(spark, data_dir).orderBy("position").collect()
    assert [r["node_id"] for r in got] == top
    for r in got:
        assert r["followers"] == len(g.inn[r["node_id"]])
        assert r["name"] == g.nodes[r["node_id"]]["name"].strip()


def undirected(g):
    adj = defaultdict(set)
    for s, d in g.F:
        adj[s].add(d)
        adj[d].add(s)
    return adj


def test_triangle_count(spark, case):
    data_dir, g = case
    adj = undirected(g)
    tri = Counter()
    for a in adj:
        for b in adj[a]:
            if b > a:
                for c in adj[a] & adj[b]:
                    if c > b:
                        tri[a] += 1
                        tri[b] += 1
                        tri[c] += 1
    want = sorted((v, tri[v], len(adj[v])) for v in g.persons)
    assert spark_rows(graph.triangle_count(spark, data_dir)) == want


def test_label_propagation(spark, case):
    data_dir, g = case
    persons = set(g.persons)
    adj = {v: {w for w in undirected(g)[v] if w in persons} for v in persons}
    label = {v: v for v in persons}
    for _ in range(5):
        new = {}
        for v in persons:
            if adj[v]:
                c = Counter(label[w] for w in adj[v])
                new[v] = min(c, key=lambda lab: (-c[lab], lab))
            else:
                new[v] = label[v]
        label = new
    size = Counter(label.values())
    want = sorted((v, label[v], size[label[v]]) for v in persons)
    assert spark_rows(graph.label_propagation_query(spark, data_dir)) == want


def test_follow_recommendations(spark, case):
    data_dir, g = case
    want = []
    for u in {s for s, _ in g.F}:
        mutual = Counter()
        for w in g.out[u]:
            for v in g.out[w]:
                if v != u and v not in g.out[u]:
                    mutual[v] += 1
        ranked = sorted((v for v in mutual if mutual[v] >= 2), key=lambda v: (-mutual[v], v))[:5]
        want += [(u, i + 1, v, mutual[v]) for i, v in enumerate(ranked)]
    assert spark_rows(graph.follow_recommendations_query(spark, data_dir)) == sorted(want)


def test_recommendations_through_hubs(spark):
    # A made-up graph: two accounts share 30,000 followers and follow 30,000 others, 1.8 billion paths.
    n = 30_000
    hubs = spark.range(2).withColumnRenamed("id", "hub")
    arcs = (spark.range(10, 10 + n).crossJoin(hubs).selectExpr("id AS src", "hub AS dst")
            .union(spark.range(100_000, 100_000 + n).crossJoin(hubs).selectExpr("hub AS src", "id AS dst"))
            # Account 10 follows the first candidate, and 11 follows one that leads to the last.
            .union(spark.createDataFrame([(10, 100_000), (11, 5), (5, 100_000 + n - 1)], "src long, dst long")))
    too_long = threading.Timer(120, spark.sparkContext.cancelAllJobs)
    too_long.start()
    try:
        got = graph.follow_recommendations(arcs)
        assert got.count() == 5 * n
        found = defaultdict(list)
        for r in got.filter("node_id IN (10, 11, 12)").orderBy("node_id", "rank").collect():
            found[r["node_id"]].append((r["candidate"], r["mutual"]))
    finally:
        too_long.cancel()
    first = [(100_000 + i, 2) for i in range(6)]
    assert found == {10: first[1:], 11: [(100_000 + n - 1, 3)] + first[:4], 12: first[:5]}


@pytest.mark.parametrize("n_hubs", [0, 3])
def test_recommendations_do_not_depend_on_the_number_of_hubs(spark, n_hubs):
    rng = np.random.default_rng(5)
    pairs = {(int(a), int(b)) for a, b in (rng.random((900, 2)) ** 2 * 60).astype(int) if a != b}
    arcs = spark.createDataFrame(sorted(pairs), "src long, dst long")
    want = []
    for u in range(60):
        mutual = Counter(v for a, w in pairs if a == u for b, v in pairs if b == w)
        fit = [v for v in mutual if mutual[v] >= 2 and v != u and (u, v) not in pairs]
        fit.sort(key=lambda v: (-mutual[v], v))
        want += [(u, i + 1, v, mutual[v]) for i, v in enumerate(fit[:5])]
    assert spark_rows(graph.follow_recommendations(arcs, n_hubs=n_hubs)) == sorted(want, key=repr)


def test_neighborhood_size_approx(spark, case):
    data_dir, g = case
    got = {r["node_id"]: (r["out_degree"], r["est_reach2"])
           for r in graph.neighborhood_size_approx(spark, data_dir).collect()}
    assert set(got) == set(g.persons)
    for u in g.persons:
        reach = set(g.out[u])
        for w in g.out[u]:
            reach |= g.out[w]
        reach.discard(u)
        out_degree, est = got[u]
        assert out_degree == len(g.out[u])
        if not reach:
            assert est == 0
        else:
            assert abs(est - len(reach)) <= 0.1 * len(reach)


def test_adjacency_docs_unnest_to_relationship_set(spark, case):
    data_dir, g = case
    docs = graph.graph_to_adjacency_docs(spark, data_dir)
    rows = docs.collect()
    assert len(rows) == len(g.nodes)
    r_set = {(e["src"], e["dst"], e["rel"]) for e in g.rels}
    unnested = {(r["node_id"], o["dst"], o["rel"]) for r in rows for o in r["out"]}
    assert unnested == r_set
    for r in rows:
        assert [(o["rel"], o["dst"]) for o in r["out"]] == sorted((o["rel"], o["dst"]) for o in r["out"])


def test_tag_trending_daily(spark, case):
    data_dir, g = case
    tags = defaultdict(set)
    for e in g.rels:
        if e["rel"] == "TAGGED":
            tags[e["src"]].add(e["dst"])
    likes = Counter()
    for e in g.rels:
        if e["rel"] == "LIKES":
            for t in tags[e["dst"]]:
                likes[(e["created_at"].date(), t)] += 1
    days = defaultdict(list)
    for (day, t), n in likes.items():
        days[day].append((t, n))
    want = []
    for day, items in days.items():
        ranked = sorted(items, key=lambda x: (-x[1], x[0]))[:10]
        want += [(day, i + 1, t, g.nodes[t]["name"], n) for i, (t, n) in enumerate(ranked)]
    assert spark_rows(graph.tag_trending_daily(spark, data_dir)) == sorted(want, key=repr)


def brandes(nodes, adj):
    bc = dict.fromkeys(nodes, 0.0)
    for s in nodes:
        stack, preds = [], defaultdict(list)
        sigma = defaultdict(float)
        sigma[s] = 1.0
        dist = {s: 0}
        q = deque([s])
        while q:
            v = q.popleft()
            stack.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = defaultdict(float)
        while stack:
            w = stack.pop()
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    return bc


def test_betweenness_is_exact_with_every_vertex_as_pivot(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    g = G(data_dir)
    persons = set(g.persons)
    adj = {v: [w for w in g.out[v] if w in persons] for v in persons}
    want = brandes(sorted(persons), adj)
    nodes, rels, _ = graph.import_graph(spark.read.parquet(f"{data_dir}/graph_nodes.parquet"),
                                        spark.read.parquet(f"{data_dir}/graph_edges.parquet"))
    got = {r["node_id"]: r["betweenness"] for r in graph.betweenness_approx(
        graph.persons(nodes), graph.follow_arcs(rels), n_pivots=10 ** 9).collect()}
    assert set(got) == persons
    for v in persons:
        assert abs(got[v] - want[v]) <= 1e-6 * max(1.0, want[v])


def test_degree_histogram(spark, case):
    data_dir, g = case
    r_set = {(e["src"], e["dst"], e["rel"]) for e in g.rels}
    out_deg, in_deg = Counter(), Counter()
    for s, d, rel in r_set:
        out_deg[(s, rel)] += 1
        in_deg[(d, rel)] += 1
    hist = {}
    for direction, degs in (("out", out_deg), ("in", in_deg)):
        for (_, rel), deg in degs.items():
            bucket = deg.bit_length() - 1
            n, mx = hist.get((rel, direction, bucket), (0, 0))
            hist[(rel, direction, bucket)] = (n + 1, max(mx, deg))
    want = sorted((rel, d, b, 1 << b, n, mx) for (rel, d, b), (n, mx) in hist.items())
    assert spark_rows(graph.degree_histogram_query(spark, data_dir)) == want


def test_bulk_import_writes_tables_and_quarantine(spark, tmp_path, case):
    data_dir, g = case
    out = str(tmp_path / "graph")
    nodes = spark.read.parquet(f"{data_dir}/graph_nodes.parquet")
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    graph.write_graph(nodes, edges, out)
    written_nodes = spark.read.parquet(f"{out}/nodes")
    assert written_nodes.count() == written_nodes.select("node_id").distinct().count() == len(g.nodes)
    rels = {r["edge_id"] for r in spark.read.parquet(f"{out}/relationships").collect()}
    assert rels == {e["edge_id"] for e in g.rels}
    raw = {e["edge_id"]: e for e in pq.read_table(f"{data_dir}/graph_edges.parquet").to_pylist()}
    dangling = {i for i, e in raw.items() if e["src"] not in g.nodes or e["dst"] not in g.nodes}
    quarantined = {r["edge_id"]: r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert set(quarantined) == dangling


def core_numbers(adj):
    """Core numbers by removing a node of least degree again and again."""
    adj = {v: set(ns) for v, ns in adj.items()}
    core, k = {}, 0
    while adj:
        v = min(adj, key=lambda u: len(adj[u]))
        k = max(k, len(adj[v]))
        core[v] = k
        for u in adj.pop(v):
            adj[u].discard(v)
    return core


def test_k_core(spark, case):
    data_dir, g = case
    adj = defaultdict(set)
    for s, d in g.F:
        adj[s].add(d)
        adj[d].add(s)
    want = core_numbers(adj)
    got = {r["node_id"]: r["core"] for r in graph.k_core(spark, data_dir).collect()}
    assert got == {p: want.get(p, 0) for p in g.persons}


def test_core_numbers_of_a_hub_a_clique_and_a_path(spark):
    # A made-up graph: node 0 follows 40 others, 1-5 all follow each other, 50-60 form a path.
    arcs = [(0, i) for i in range(1, 41)] + [(a, b) for a in range(1, 6) for b in range(1, 6) if a < b]
    arcs += [(i, i + 1) for i in range(50, 60)] + [(51, 50)]
    adj = defaultdict(set)
    for s, d in arcs:
        adj[s].add(d)
        adj[d].add(s)
    want = core_numbers(adj) | {99: 0}
    vertices = spark.createDataFrame([(v,) for v in want], "node_id long")
    frame = spark.createDataFrame(arcs, "src long, dst long")
    got = graph.core_numbers(vertices, frame, hub_slice=7)
    assert {r["node_id"]: r["core"] for r in got.collect()} == want
    assert graph.core_numbers(vertices, frame.limit(0)).filter("core = 0").count() == len(want)


def test_core_numbers_rounds_send_no_table_to_every_machine(spark, monkeypatch):
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(graph, "store", recorded)
    # A made-up path of six accounts: all lie in the first core.
    arcs = spark.createDataFrame([(i, i + 1) for i in range(5)], "src long, dst long")
    cores = graph.core_numbers(spark.range(6).withColumnRenamed("id", "node_id"), arcs)
    assert {r["core"] for r in cores.collect()} == {1}
    rounds = plans[2:]
    assert rounds and not any("Broadcast" in p for p in rounds)
