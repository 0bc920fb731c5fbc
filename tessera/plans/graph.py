"""Jobs over the node and relationship exports of a property graph.

The exports are cleaned once (:func:`import_graph`): repeated rows collapse,
relationships whose ends are not nodes go to quarantine.  Analyses then run
on the *follow graph* F: distinct ``(src, dst)`` of ``FOLLOWS`` relationships
without self-loops.

Iterative algorithms (breadth-first search, shortest paths, components,
PageRank, label propagation) are rounds of joins and aggregations.  Each round
only expands the vertices whose value changed in the previous one, and its
result is checkpointed into the shared folder, so lineage stays one round
deep and a lost executor recomputes at most one round.  Per-vertex
aggregations (``min``, ``sum``, ``count``) combine map-side, which keeps the
few accounts that draw most of the traffic from landing whole in one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.json_columns import trim_space
from tessera.operators.components import components
from tessera.operators.iterate import hold, materialize, store
from tessera.operators.ranges import with_ranks
from tessera.operators.topk import top_k
from tessera.sources.tables import read_table

DAMPING = 0.85


# ---------------------------------------------------------------------------
# Cleaning.

def clean_nodes(nodes: DataFrame) -> DataFrame:
    """One row per node id (repeated export rows are copies)."""
    return nodes.dropDuplicates(["node_id"])


def import_graph(nodes: DataFrame, edges: DataFrame, rel_types=None
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(nodes, relationships, quarantine) of a raw export.

    Relationships carry their end nodes' labels; a relationship with an end
    that is not a node is quarantined with the reason.  ``rel_types`` keeps
    only those relationship types; the filter reaches the parquet scan
    because copies of an edge share its type.
    """
    n = clean_nodes(nodes)
    labels = n.select("node_id", "label")
    if rel_types:
        edges = edges.filter(F.col("rel").isin(*rel_types))
    e = edges.dropDuplicates(["edge_id"])
    joined = (e.join(labels.withColumnsRenamed({"node_id": "src", "label": "src_label"}),
                     "src", "left")
              .join(labels.withColumnsRenamed({"node_id": "dst", "label": "dst_label"}),
                    "dst", "left"))
    cols = ["edge_id", "src", "dst", "rel", "weight", "created_at", "src_label", "dst_label"]
    ok = F.col("src_label").isNotNull() & F.col("dst_label").isNotNull()
    rels = joined.filter(ok).select(*cols)
    reason = (F.when(F.col("src_label").isNull() & F.col("dst_label").isNull(), "dangling_both")
              .when(F.col("src_label").isNull(), "dangling_src").otherwise("dangling_dst"))
    quarantine = joined.filter(~ok).select(*cols[:6], reason.alias("reason"))
    return n, rels, quarantine


def write_graph(nodes: DataFrame, edges: DataFrame, out_dir: str) -> None:
    """Write the node table, relationship table and quarantine under ``out_dir``."""
    n, rels, quarantine = import_graph(nodes, edges)
    n.write.mode("overwrite").parquet(f"{out_dir}/nodes")
    rels.write.mode("overwrite").parquet(f"{out_dir}/relationships")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def relationship_set(rels: DataFrame) -> DataFrame:
    """Distinct (src, dst, rel): repeats under several edge ids count once."""
    return rels.select("src", "dst", "rel").distinct()


def follow_arcs(rels: DataFrame) -> DataFrame:
    """The follow graph F: distinct (src, dst) of FOLLOWS without self-loops."""
    return (rels.filter((F.col("rel") == "FOLLOWS") & (F.col("src") != F.col("dst")))
            .select("src", "dst").distinct())


def persons(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("label") == "Person").select("node_id")


def undirected(arcs: DataFrame) -> DataFrame:
    """Both directions of every arc, each neighbour pair once: (x, y)."""
    return (arcs.select(F.col("src").alias("x"), F.col("dst").alias("y"))
            .union(arcs.select(F.col("dst").alias("x"), F.col("src").alias("y")))
            .distinct())


def in_degrees(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy(F.col("dst").alias("node_id")).agg(F.count("*").alias("in_degree"))


def most_followed(arcs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nodes with the largest in-degree, ties to the smaller id.

    A global ``orderBy().limit()`` runs as a per-partition top-k and a merge.
    """
    return (in_degrees(arcs).orderBy(F.col("in_degree").desc(), F.col("node_id").asc())
            .limit(k).select("node_id"))


# ---------------------------------------------------------------------------
# Degrees, quality, reshaping.

def degrees(rels: DataFrame) -> DataFrame:
    """In- and out-degree per node and relationship type (one shuffle)."""
    r = relationship_set(rels)
    ends = (r.select(F.col("src").alias("node_id"), "rel", F.lit(1).alias("o"), F.lit(0).alias("i"))
            .unionByName(r.select(F.col("dst").alias("node_id"), "rel", F.lit(0).alias("o"),
                                  F.lit(1).alias("i"))))
    return (ends.groupBy("node_id", "rel")
            .agg(F.sum("o").cast("bigint").alias("out_degree"),
                 F.sum("i").cast("bigint").alias("in_degree")))


def degree_histogram(rels: DataFrame) -> DataFrame:
    """Nodes per relationship type, direction and power-of-two degree bucket.

    A bucket ``b`` holds degrees in ``[2^b, 2^(b+1))``; the tail shows how
    skewed each relationship type is before choosing a join strategy.
    Columns: rel, direction ('out' or 'in'), bucket, min_degree, n_nodes,
    max_degree.
    """
    d = degrees(rels)
    ends = (d.select("rel", F.lit("out").alias("direction"), F.col("out_degree").alias("degree"))
            .unionByName(d.select("rel", F.lit("in").alias("direction"),
                                  F.col("in_degree").alias("degree")))
            .filter(F.col("degree") > 0))
    bucket = F.floor(F.log2("degree")).cast("int")
    return (ends.groupBy("rel", "direction", bucket.alias("bucket"))
            .agg(F.count("*").alias("n_nodes"), F.max("degree").alias("max_degree"))
            .withColumn("min_degree", F.expr("shiftleft(CAST(1 AS BIGINT), bucket)"))
            .select("rel", "direction", "bucket", "min_degree", "n_nodes", "max_degree"))


def quality_report(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every (edge_id, problem) over the raw relationship export."""
    ids = nodes.select("node_id").distinct()
    per_edge = edges.groupBy("edge_id").agg(
        F.count("*").alias("n_rows"), F.first("src").alias("src"),
        F.first("dst").alias("dst"), F.first("rel").alias("rel"))
    first_id = (per_edge.groupBy("src", "dst", "rel")
                .agg(F.min("edge_id").alias("first_id")))
    e = (per_edge.join(first_id, ["src", "dst", "rel"])
         .join(ids.withColumnRenamed("node_id", "src").withColumn("src_ok", F.lit(True)),
               "src", "left")
         .join(ids.withColumnRenamed("node_id", "dst").withColumn("dst_ok", F.lit(True)),
               "dst", "left"))
    problems = F.array_compact(F.array(
        F.when(F.col("src_ok").isNull(), F.lit("dangling_src")),
        F.when(F.col("dst_ok").isNull(), F.lit("dangling_dst")),
        F.when(F.col("src") == F.col("dst"), F.lit("self_loop")),
        F.when(F.col("n_rows") > 1, F.lit("repeated_row")),
        F.when(F.col("edge_id") > F.col("first_id"), F.lit("duplicate"))))
    return e.select("edge_id", F.explode(problems).alias("problem"), "rel")


def adjacency_docs(nodes: DataFrame, rels: DataFrame) -> DataFrame:
    """One document per node with sorted out- and in-neighbour arrays."""
    r = relationship_set(rels)
    out = (r.groupBy(F.col("src").alias("node_id"))
           .agg(F.array_sort(F.collect_list(F.struct("rel", "dst"))).alias("out")))
    inn = (r.groupBy(F.col("dst").alias("node_id"))
           .agg(F.array_sort(F.collect_list(F.struct("rel", "src"))).alias("in")))
    empty_out = F.array().cast("array<struct<rel:string,dst:bigint>>")
    empty_in = F.array().cast("array<struct<rel:string,src:bigint>>")
    return (nodes.select("node_id", "label", "name")
            .join(out, "node_id", "left").join(inn, "node_id", "left")
            .select("node_id", "label", "name", F.coalesce("out", empty_out).alias("out"),
                    F.coalesce("in", empty_in).alias("in")))


# ---------------------------------------------------------------------------
# Traversals.

def bfs(arcs: DataFrame, seeds: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Fewest hops from each seed to every node it reaches along ``arcs``.

    ``seeds`` has columns (seed, node); the result (seed, node, hops) holds
    each reached pair once.  Only the newest frontier is expanded per round.
    """
    visited = materialize(seeds.select("seed", "node", F.lit(0).alias("hops")).distinct())
    frontier = visited
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        step = (frontier.join(arcs, frontier["node"] == arcs["src"])
                .select("seed", F.col("dst").alias("node")).distinct()
                .join(visited, ["seed", "node"], "left_anti")
                .withColumn("hops", F.lit(hop)))
        frontier = materialize(step)
        if frontier.isEmpty():
            break
        visited = materialize(visited.unionByName(frontier))
    return visited


def k_hop_reach(arcs: DataFrame, n_seeds: int = 3, max_hops: int = 3) -> DataFrame:
    """Nodes within ``max_hops`` of the most-followed accounts."""
    seeds = most_followed(arcs, n_seeds).select(F.col("node_id").alias("seed"),
                                                 F.col("node_id").alias("node"))
    reached = bfs(arcs, seeds, max_hops)
    return (reached.groupBy(F.col("node").alias("node_id"))
            .agg(F.min("hops").cast("int").alias("hops"),
                 F.countDistinct("seed").cast("int").alias("n_seeds")))


def hops_to_target(arcs: DataFrame) -> DataFrame:
    """Fewest follow hops from every node to the most-followed account."""
    target = most_followed(arcs, 1).select(F.col("node_id").alias("seed"),
                                           F.col("node_id").alias("node"))
    reverse = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return bfs(reverse, target).select(F.col("node").alias("node_id"),
                                       F.col("hops").cast("int").alias("hops"))


def cheapest_paths(rels: DataFrame, eps: float = 1e-12) -> DataFrame:
    """Least total cost from the most-followed account (Bellman-Ford rounds).

    Arc cost is the least ``1 - weight`` over its relationships (null weight
    costs 1).  Each round relaxes only arcs leaving vertices improved in the
    previous round.
    """
    follows = rels.filter((F.col("rel") == "FOLLOWS") & (F.col("src") != F.col("dst")))
    arcs = (follows.groupBy("src", "dst")
            .agg(F.min(F.coalesce(1 - F.col("weight"), F.lit(1.0))).alias("cost")))
    source = most_followed(follows.select("src", "dst").distinct(), 1)
    dist = materialize(source.select("node_id", F.lit(0.0).alias("dist")))
    active = dist
    while True:
        cand = (active.join(arcs, active["node_id"] == arcs["src"])
                .groupBy(F.col("dst").alias("node_id"))
                .agg(F.min(F.col("dist") + F.col("cost")).alias("cand")))
        improved = (cand.join(dist, "node_id", "left")
                    .filter(F.col("dist").isNull() | (F.col("cand") < F.col("dist") - eps))
                    .select("node_id", F.col("cand").alias("dist")))
        active = materialize(improved)
        if active.isEmpty():
            break
        dist = materialize(dist.join(active, "node_id", "left_anti").unionByName(active))
    return dist


def connected_components(nodes: DataFrame, rels: DataFrame) -> DataFrame:
    """Weakly connected components, each named by its smallest node id.

    The number of rounds grows with the logarithm of the graph, not with its
    longest path (:mod:`tessera.operators.components`).
    """
    found = components(rels, "src", "dst").toDF("node_id", "comp")
    labels = materialize(nodes.join(found, "node_id", "left")
                         .select("node_id", F.coalesce("comp", "node_id").alias("comp")))
    sizes = labels.groupBy("comp").agg(F.count("*").alias("size"))
    return (labels.join(sizes, "comp")
            .select("node_id", F.col("comp").alias("component"), "size"))


def _min_label_rounds(labels: DataFrame, arcs: DataFrame, label: str) -> DataFrame:
    """Propagate the smallest label along ``arcs`` (src -> dst) to a fixed point.

    ``labels`` holds (node_id, label, changed); only changed vertices send.
    """
    while True:
        proposals = (labels.filter("changed").join(arcs, F.col("node_id") == arcs["src"])
                     .groupBy(F.col("dst").alias("node_id")).agg(F.min(label).alias("cand")))
        labels = materialize(
            labels.join(proposals, "node_id", "left")
            .select("node_id",
                    F.least(F.col(label), F.col("cand")).alias(label),
                    F.coalesce(F.col("cand") < F.col(label), F.lit(False)).alias("changed")))
        if labels.filter("changed").isEmpty():
            return labels.drop("changed")


def _reach_min_label(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """For every vertex, the smallest vertex id that reaches it along ``arcs``."""
    labels = materialize(vertices.select("node_id", F.col("node_id").alias("color"),
                                         F.lit(True).alias("changed")))
    return _min_label_rounds(labels, arcs, "color")


def strongly_connected_components(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """Strongly connected components by forward colouring and backward closure.

    Each pass colours every remaining vertex with the smallest id reaching it;
    a colour's root then collects, walking arcs backwards inside its colour,
    exactly the vertices it reaches and is reached by: its component, whose
    smallest id is the root.  Found components leave the graph; vertices
    without remaining in- or out-arcs are singletons and leave at once.
    """
    remaining = materialize(vertices.select("node_id"))
    arcs = (arcs.join(remaining.withColumnRenamed("node_id", "src"), "src", "left_semi")
            .join(remaining.withColumnRenamed("node_id", "dst"), "dst", "left_semi"))
    arcs = materialize(arcs.select("src", "dst"))
    found = None
    while not remaining.isEmpty():
        # Trim vertices with no remaining in- or out-arcs: singletons.
        has_in = arcs.select(F.col("dst").alias("node_id")).distinct()
        has_out = arcs.select(F.col("src").alias("node_id")).distinct()
        core = remaining.join(has_in, "node_id", "left_semi").join(has_out, "node_id", "left_semi")
        singles = remaining.join(core, "node_id", "left_anti").select(
            "node_id", F.col("node_id").alias("scc"))
        colors = _reach_min_label(core, arcs)
        colored = (arcs.join(colors.withColumnsRenamed({"node_id": "src", "color": "cs"}), "src")
                   .join(colors.withColumnsRenamed({"node_id": "dst", "color": "cd"}), "dst")
                   .filter(F.col("cs") == F.col("cd")).select("src", "dst", F.col("cs").alias("c")))
        colored = materialize(colored)
        members = materialize(colors.filter(F.col("node_id") == F.col("color"))
                              .select("node_id", F.col("color").alias("scc")))
        active = members
        while True:
            step = (active.join(colored, (active["node_id"] == colored["dst"])
                                & (active["scc"] == colored["c"]))
                    .select(F.col("src").alias("node_id"), "scc").distinct()
                    .join(members, "node_id", "left_anti"))
            active = materialize(step)
            if active.isEmpty():
                break
            members = materialize(members.unionByName(active))
        done = singles.unionByName(members)
        found = materialize(done if found is None else found.unionByName(done))
        remaining = materialize(remaining.join(done, "node_id", "left_anti"))
        arcs = materialize(arcs.join(done.withColumnRenamed("node_id", "src"), "src", "left_anti")
                           .join(done.withColumnRenamed("node_id", "dst"), "dst", "left_anti"))
    sizes = found.groupBy("scc").agg(F.count("*").alias("scc_size"))
    return found.join(sizes, "scc").select("node_id", "scc", "scc_size")


# ---------------------------------------------------------------------------
# Ranking and local structure.

def pagerank(vertices: DataFrame, arcs: DataFrame, damping: float = DAMPING,
             tol: float = 1e-6, check_every: int = 5) -> DataFrame:
    """PageRank with dangling mass spread evenly, to a fixed point.

    Runs ``check_every`` rounds as one job, in which only map-side combined
    contributions are shuffled and only the last ranks are written.  The mass of
    vertices without out-arcs is taken before these rounds, and the ranks are scaled
    to sum 1 after them, which leads to the same fixed point on every graph.  Ends
    when no rank changed by more than ``tol`` relative to its value in one job.
    """
    v = store(vertices.select("node_id").distinct())
    n = v.count()
    if n == 0:
        return v.withColumn("rank", F.lit(0.0))
    a = (arcs.join(v.withColumnRenamed("node_id", "src"), "src", "left_semi")
         .join(v.withColumnRenamed("node_id", "dst"), "dst", "left_semi"))
    a = store(a.select("src", "dst"))
    out = a.groupBy("src").agg(F.count("*").alias("out"))
    # Arcs and vertices stay where a vertex's rank arrives.
    held = hold(a, "src")
    marked = v.join(out.withColumnRenamed("src", "node_id").hint("merge"), "node_id", "left")
    v = hold(marked.select("node_id", "out"), "node_id")
    rank = v.withColumn("rank", F.lit(1.0 / n))
    dangling = v.filter("out IS NULL").count() / n
    while True:
        new = rank
        for _ in range(check_every):
            share = new.filter("out IS NOT NULL").select("node_id", (F.col("rank") / F.col("out")).alias("share"))
            contrib = (share.hint("merge").join(held, F.col("node_id") == F.col("src"))
                       .groupBy(F.col("dst").alias("node_id")).agg(F.sum("share").alias("c")))
            new = v.join(contrib.hint("merge"), "node_id", "left").select(
                "node_id", "out",
                ((1 - damping) / n + damping * (F.coalesce("c", F.lit(0.0)) + dangling / n)).alias("rank"))
        old = rank.select("node_id", F.col("rank").alias("old"))
        new = materialize(new.join(old.hint("merge"), "node_id"))
        growth = F.col("rank") / F.col("old")
        total, idle, least, most = new.agg(
            F.sum("rank"), F.coalesce(F.sum(F.when(F.col("out").isNull(), F.col("rank"))), F.lit(0.0)),
            F.min(growth), F.max(growth)).first()
        rank = new.select("node_id", "out", (F.col("rank") / total).alias("rank"))
        dangling = idle / total
        if max(most / total - 1, 1 - least / total) < tol:
            held.unpersist()
            v.unpersist()
            return rank.select("node_id", "rank")


def triangles(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected graph, and its degree.

    Edges are oriented from the endpoint of lower (degree, id) to the higher
    one, so every vertex pairs only its higher-ranked neighbours: at most
    about sqrt(2m) of them, however many followers it has.
    """
    edges = (arcs.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .distinct())
    deg = (edges.select(F.col("a").alias("node_id")).union(edges.select(F.col("b")))
           .groupBy("node_id").agg(F.count("*").alias("degree")))
    ranked = (edges.join(deg.withColumnsRenamed({"node_id": "a", "degree": "da"}), "a")
              .join(deg.withColumnsRenamed({"node_id": "b", "degree": "db"}), "b"))
    rank_a = F.struct(F.col("da").alias("d"), F.col("a").alias("id"))
    rank_b = F.struct(F.col("db").alias("d"), F.col("b").alias("id"))
    a_first = rank_a < rank_b
    oriented = materialize(ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        F.when(a_first, rank_b).otherwise(rank_a).alias("rv")))
    o2 = oriented.withColumnsRenamed({"v": "w", "rv": "rw"})
    wedges = (oriented.join(o2, "u").filter(F.col("rv") < F.col("rw")).select("u", "v", "w"))
    closing = oriented.select(F.col("u").alias("v"), F.col("v").alias("w"))
    tri = wedges.join(closing, ["v", "w"])
    per_node = (tri.select(F.explode(F.array("u", "v", "w")).alias("node_id"))
                .groupBy("node_id").agg(F.count("*").alias("triangles")))
    return (vertices.select("node_id").join(per_node, "node_id", "left")
            .join(deg, "node_id", "left")
            .select("node_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
                    F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))


# Neighbours of one node that are told of its value in a single task.
HUB_SLICE = 100_000


def core_numbers(vertices: DataFrame, arcs: DataFrame, hub_slice: int = HUB_SLICE) -> DataFrame:
    """The core number of every vertex in the undirected graph; 0 without neighbours.

    It is the greatest k for which the vertex lies in a set whose members have k
    neighbours each within the set.  Every vertex starts with its degree and takes
    the greatest h for which h neighbours have at least h, until nothing changes;
    this ends at the core numbers.  A vertex remembers how many neighbours have which
    value, so only values that fell travel, counted before the shuffle, along pairs
    that stay in place.  A vertex with very many neighbours tells them in slices.
    """
    pairs = store(undirected(arcs))
    degree = pairs.groupBy("x").agg(F.count("*").alias("core"))
    state = store(degree.select("x", "core", F.lit(None).cast("long").alias("was"),
                                F.ceil(F.col("core") / hub_slice).alias("slices"),
                                F.array().cast("array<struct<below:bigint,n:bigint>>").alias("seen")))
    held = hold(pairs.join(state.select("x", "slices").hint("merge"), "x")
                .select("x", F.pmod(F.xxhash64("y"), "slices").alias("slice"), "y"), "x", "slice")
    while True:
        fallen = state.filter("was IS NULL OR core < was")  # at first, all
        if fallen.isEmpty():
            break
        told = fallen.select("x", "was", "core", F.explode(
            F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
        news = (told.hint("merge").join(held, ["x", "slice"])
                .groupBy(F.col("y").alias("x"), "was", "core").agg(F.count("*").alias("n"))
                .groupBy("x").agg(F.collect_list(F.struct("was", "core", "n")).alias("news")))
        state = store(_lower_cores(state.join(news.hint("merge"), "x", "left")))
    held.unpersist()
    core = state.select(F.col("x").alias("node_id"), "core")
    return (vertices.select("node_id").join(core.hint("merge"), "node_id", "left")
            .select("node_id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core")))


def _lower_cores(state: DataFrame) -> DataFrame:
    """One round of :func:`core_numbers`: every vertex takes in the ``news`` of its neighbours.

    ``seen`` counts neighbours by value, negated so that the greatest sort first;
    values above the vertex's own count as its own.
    """
    # Of one value, neighbours that left sort before those that came: no sum on the way is too high.
    known = F.expr("""array_sort(transform(concat(seen,
        transform(filter(news, m -> m.was IS NOT NULL), m -> struct(-m.was AS below, -m.n AS n)),
        transform(news, m -> struct(-m.core AS below, m.n AS n))),
        e -> struct(greatest(e.below, -core) AS below, e.n AS n)))""")
    h = F.expr("""aggregate(known, struct(0L AS n, 0L AS h),
        (t, e) -> struct(t.n + e.n AS n, greatest(t.h, least(-e.below, t.n + e.n)) AS h), t -> t.h)""")
    seen = F.expr("""filter(transform(array_distinct(transform(known, e -> greatest(e.below, -h))), b -> struct(b AS below,
        aggregate(filter(known, e -> greatest(e.below, -h) = b), 0L, (t, e) -> t + e.n) AS n)), e -> e.n > 0)""")
    return (state.withColumn("known", F.when(F.col("news").isNotNull(), known))
            .withColumn("h", F.coalesce(h, "core"))
            .select("x", F.col("h").alias("core"), F.col("core").alias("was"), "slices",
                    F.coalesce(seen, "seen").alias("seen")))


def label_propagation(vertices: DataFrame, arcs: DataFrame, rounds: int = 5) -> DataFrame:
    """Synchronous label propagation on the undirected graph.

    Every round each vertex with neighbours adopts the label most of them
    held in the previous round, ties to the smallest label.
    """
    v = vertices.select("node_id").distinct()
    adj = undirected(arcs)
    adj = (adj.join(v.withColumnRenamed("node_id", "x"), "x", "left_semi")
           .join(v.withColumnRenamed("node_id", "y"), "y", "left_semi"))
    adj = materialize(adj)
    labels = materialize(v.select("node_id", F.col("node_id").alias("label")))
    for _ in range(rounds):
        votes = (labels.join(adj, labels["node_id"] == adj["y"])
                 .groupBy(F.col("x").alias("node_id"), "label").agg(F.count("*").alias("n")))
        best = (votes.groupBy("node_id")
                .agg(F.max(F.struct("n", (-F.col("label")).alias("neg"))).alias("b"))
                .select("node_id", (-F.col("b.neg")).alias("new_label")))
        labels = materialize(labels.join(best, "node_id", "left").select(
            "node_id", F.coalesce("new_label", "label").alias("label")))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("node_id", F.col("label").alias("community"), "size")


# Accounts whose followers and followees are matched as sets instead of pair by pair.
HUBS = 8


def follow_recommendations(arcs: DataFrame, k: int = 5, min_mutual: int = 2,
                           n_hubs: int = HUBS) -> DataFrame:
    """Accounts followed by at least ``min_mutual`` of one's followees.

    Two-hop paths are listed and counted, except through the ``n_hubs`` accounts
    with the most: there, every follower meets every followee, and their number
    grows with the square of the graph.  What hubs add to a pair is the number of
    them that the one follows and that follow the other, known from two bit sets.
    Candidates that only hubs lead to come from :func:`_hub_candidates`.
    """
    arcs = materialize(arcs)
    followees = arcs.groupBy(F.col("src").alias("node_id")).agg(F.count("*").alias("n_out"))
    hubs = [r["node_id"] for r in in_degrees(arcs).join(followees.hint("merge"), "node_id")
            .orderBy((F.col("in_degree") * F.col("n_out")).desc(), "node_id").limit(n_hubs).collect()]

    def bits(column: str) -> Column:
        return sum((F.when(F.col(column) == h, 1 << i).otherwise(0) for i, h in enumerate(hubs)),
                   F.lit(0)).cast("long")

    users = arcs.groupBy(F.col("src").alias("u")).agg(F.sum(bits("dst")).alias("follows"),
                                                      F.count("*").alias("n_out"))
    known = arcs.groupBy(F.col("dst").alias("v")).agg(F.sum(bits("src")).alias("followed_by"))
    users, known = materialize(users), materialize(known)
    first = (arcs.filter(~F.col("dst").isin(hubs)).select(F.col("src").alias("u"), F.col("dst").alias("w"))
             .join(users.hint("merge"), "u"))
    second = (arcs.filter(~F.col("src").isin(hubs)).select(F.col("src").alias("w"), F.col("dst").alias("v"))
              .join(known.hint("merge"), "v"))
    shared = F.bit_count(F.col("follows").bitwiseAND(F.col("followed_by"))).alias("hubs")
    listed = first.join(second, "w").select("u", "v", shared, F.lit(1).alias("path"))
    if hubs:
        listed = listed.union(_hub_candidates(users, known, k, min_mutual)
                              .select("u", "v", "hubs", F.lit(0).alias("path")))
    counts = (listed.filter(F.col("u") != F.col("v"))
              .groupBy("u", "v").agg((F.sum("path") + F.max("hubs")).alias("mutual"))
              .filter(F.col("mutual") >= min_mutual))
    fresh = counts.join(arcs.select(F.col("src").alias("u"), F.col("dst").alias("v")),
                        ["u", "v"], "left_anti")
    ranked = top_k(fresh, ["u"], [F.col("mutual").desc(), F.col("v").asc()], k,
                   salt=F.xxhash64("v"))
    return ranked.select(F.col("u").alias("node_id"), "rank", F.col("v").alias("candidate"),
                         "mutual")


def _hub_candidates(users: DataFrame, known: DataFrame, k: int, min_mutual: int) -> DataFrame:
    """(u, v, hubs): for every user, the accounts that most of its hubs follow.

    Users that follow the same hubs share one list, most hubs first, then smaller
    ids.  A user can only pass over itself and its followees, so that many entries
    and ``k`` more hold all of its best candidates among those without other paths.
    """
    least = max(min_mutual, 1)
    asking = (users.filter(F.bit_count("follows") >= least)
              .select("u", "follows", (F.col("n_out") + 1 + k).alias("needed")))
    ranked = with_ranks(known.filter(F.bit_count("followed_by") >= least), ["followed_by"], ["v"])
    groups = ranked.groupBy("followed_by").agg(F.count("*").alias("size"))
    longest = asking.groupBy("follows").agg(F.max("needed").alias("longest"))
    hubs = F.bit_count(F.col("follows").bitwiseAND(F.col("followed_by")))
    # Groups of accounts that come after enough others are not needed.
    better = Window.partitionBy("follows").orderBy(F.col("hubs").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    level = Window.partitionBy("follows", "hubs")
    pairs = (longest.crossJoin(groups).withColumn("hubs", hubs).filter(F.col("hubs") >= least)
             .withColumn("before", F.sum("size").over(better) - F.sum("size").over(level))
             .filter("before < longest").select("follows", "followed_by", "hubs", "longest"))
    lists = (ranked.drop("group_size").join(F.broadcast(pairs), "followed_by")
             .filter("rank <= longest").select("follows", "hubs", "v", "longest"))
    lists = (with_ranks(lists, ["follows"], [F.col("hubs").desc(), "v"])
             .filter("rank <= longest").select("follows", "rank", "v", "hubs"))
    places = asking.select("u", "follows", F.explode(F.sequence(F.lit(1).cast("long"), "needed")).alias("rank"))
    return places.join(lists, ["follows", "rank"]).select("u", "v", "hubs")


def mutual_follows(rels: DataFrame) -> DataFrame:
    """Pairs a < b following each other, with each direction's greatest weight."""
    follows = (rels.filter((F.col("rel") == "FOLLOWS") & (F.col("src") != F.col("dst")))
               .groupBy("src", "dst").agg(F.max("weight").alias("w")))
    ab = follows.filter(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("w").alias("w_ab"))
    ba = follows.filter(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("w").alias("w_ba"))
    return ab.join(ba, ["a", "b"]).select("a", "b", "w_ab", "w_ba")


def neighborhood_sizes(vertices: DataFrame, arcs: DataFrame, lg_k: int = 11) -> DataFrame:
    """Approximate distinct nodes within two follow hops, per vertex.

    Each vertex's followees are summarised once as a HyperLogLog sketch; a
    vertex unions the sketches of its followees with the sketch of its own
    followees, so no two-hop path is ever materialised.  A vertex reaching
    itself in two hops (a mutual follow) is subtracted exactly.
    """
    sketches = arcs.groupBy(F.col("src").alias("w")).agg(
        F.hll_sketch_agg("dst", lg_k).alias("s"))
    own = arcs.groupBy(F.col("src").alias("node_id")).agg(
        F.hll_sketch_agg("dst", lg_k).alias("s"), F.count("*").alias("out_degree"))
    via = (arcs.join(sketches, arcs["dst"] == sketches["w"])
           .select(F.col("src").alias("node_id"), "s"))
    union = (via.unionByName(own.select("node_id", "s")).groupBy("node_id")
             .agg(F.hll_union_agg("s").alias("u")))
    back = (arcs.alias("p").join(arcs.alias("q"), (F.col("p.dst") == F.col("q.src"))
                                 & (F.col("q.dst") == F.col("p.src")), "left_semi")
            .select(F.col("src").alias("node_id")).distinct().withColumn("self", F.lit(1)))
    est = (union.join(own.select("node_id", "out_degree"), "node_id")
           .join(back, "node_id", "left")
           .select("node_id", "out_degree",
                   (F.hll_sketch_estimate("u") - F.coalesce("self", F.lit(0))).cast("double")
                   .alias("est_reach2")))
    return (vertices.select("node_id").join(est, "node_id", "left")
            .select("node_id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.coalesce("est_reach2", F.lit(0.0)).alias("est_reach2")))


def tag_cooccurrence(rels: DataFrame) -> DataFrame:
    """Tag pairs labelling the same posts, with counts and lift."""
    tagging = (rels.filter(F.col("rel") == "TAGGED")
               .select(F.col("src").alias("post"), F.col("dst").alias("tag")).distinct())
    n_posts = tagging.select("post").distinct().agg(F.count("*")).scalar()
    n_tag = tagging.groupBy("tag").agg(F.count("*").alias("nt"))
    pairs = (tagging.alias("x").join(tagging.alias("y"), "post")
             .filter(F.col("x.tag") < F.col("y.tag"))
             .groupBy(F.col("x.tag").alias("tag_a"), F.col("y.tag").alias("tag_b"))
             .agg(F.count("*").alias("n_posts")))
    return (pairs.join(n_tag.withColumnsRenamed({"tag": "tag_a", "nt": "na"}), "tag_a")
            .join(n_tag.withColumnsRenamed({"tag": "tag_b", "nt": "nb"}), "tag_b")
            .select("tag_a", "tag_b", "n_posts",
                    (F.col("n_posts") * n_posts / (F.col("na") * F.col("nb"))).alias("lift")))


def trending_tags(nodes: DataFrame, rels: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags whose posts drew the most likes each day."""
    likes = (rels.filter(F.col("rel") == "LIKES")
             .select("edge_id", F.col("dst").alias("post"), F.to_date("created_at").alias("day")))
    tagging = (rels.filter(F.col("rel") == "TAGGED")
               .select(F.col("src").alias("post"), F.col("dst").alias("tag_id")).distinct())
    counts = (likes.join(tagging, "post").groupBy("day", "tag_id")
              .agg(F.count("*").alias("likes")))
    ranked = top_k(counts, ["day"], [F.col("likes").desc(), F.col("tag_id").asc()], k,
                   salt=F.xxhash64("tag_id"))
    names = nodes.select(F.col("node_id").alias("tag_id"), "name")
    return ranked.join(names, "tag_id").select("day", "rank", "tag_id", "name", "likes")


def influencers(nodes: DataFrame, arcs: DataFrame, ranks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-ranked persons not known to be bots."""
    cand = nodes.filter((F.col("label") == "Person") & ~F.coalesce(F.col("is_bot"), F.lit(False)))
    top = (ranks.join(cand.select("node_id", "name"), "node_id")
           .orderBy(F.col("rank").desc(), F.col("node_id").asc()).limit(k))
    w = Window.orderBy(F.col("rank").desc(), F.col("node_id").asc())
    return (top.join(in_degrees(arcs), "node_id", "left")
            .select(F.row_number().over(w).cast("int").alias("position"), "node_id",
                    trim_space(F.col("name")).alias("name"),
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("followers"), "rank"))


def betweenness_approx(vertices: DataFrame, arcs: DataFrame, n_pivots: int = 32) -> DataFrame:
    """Approximate betweenness centrality from shortest paths of sampled pivots.

    Brandes' algorithm from ``n_pivots`` sources at once: a breadth-first pass
    counts shortest paths level by level as (source, vertex, sigma) rows, then
    dependencies flow back one level per round.  Sums over the pivots are
    scaled by ``N / n_pivots``, an unbiased estimate of the exact score.
    Pivots are the vertices of smallest id hash, so reruns pick the same ones.
    """
    v = materialize(vertices.select("node_id").distinct())
    n = v.count()
    a = materialize(arcs.join(v.withColumnRenamed("node_id", "src"), "src", "left_semi")
                    .join(v.withColumnRenamed("node_id", "dst"), "dst", "left_semi")
                    .select("src", "dst"))
    if n_pivots >= n:
        pivots = v
    else:
        pivots = materialize(v.orderBy(F.xxhash64("node_id"), "node_id").limit(n_pivots))
    k = pivots.count()
    levels = [materialize(pivots.select(F.col("node_id").alias("s"), F.col("node_id").alias("v"),
                                        F.lit(1.0).alias("sigma")))]
    visited = levels[0].select("s", "v")
    while True:
        step = (levels[-1].join(a, levels[-1]["v"] == a["src"])
                .groupBy("s", F.col("dst").alias("v")).agg(F.sum("sigma").alias("sigma"))
                .join(visited, ["s", "v"], "left_anti"))
        step = materialize(step)
        if step.isEmpty():
            break
        levels.append(step)
        visited = materialize(visited.unionByName(step.select("s", "v")))
    child = None
    parts = []
    for d in range(len(levels) - 1, 1, -1):
        lower = levels[d].select(F.col("s").alias("ls"), F.col("v").alias("w"),
                                 F.col("sigma").alias("sw"))
        if child is not None:
            lower = lower.join(child.withColumnsRenamed({"s": "ls", "v": "w"}), ["ls", "w"], "left")
        else:
            lower = lower.withColumn("delta", F.lit(0.0))
        upper = levels[d - 1].select("s", "v", F.col("sigma").alias("sv"))
        contrib = (upper.join(a, upper["v"] == a["src"])
                   .join(lower, (F.col("s") == F.col("ls")) & (F.col("dst") == F.col("w")))
                   .select("s", "v", (F.col("sv") / F.col("sw")
                                      * (1 + F.coalesce("delta", F.lit(0.0)))).alias("c")))
        child = materialize(contrib.groupBy("s", "v").agg(F.sum("c").alias("delta")))
        parts.append(child)
    scale = float(n) / k if k else 0.0
    if not parts:
        return v.select("node_id", F.lit(0.0).alias("betweenness"))
    deps = parts[0]
    for p in parts[1:]:
        deps = deps.unionByName(p)
    sums = deps.groupBy(F.col("v").alias("node_id")).agg(F.sum("delta").alias("dep"))
    return (v.join(sums, "node_id", "left")
            .select("node_id", (F.coalesce("dep", F.lit(0.0)) * scale).alias("betweenness")))


# ---------------------------------------------------------------------------
# Jobs over an export folder: each takes (spark, data_dir).

def _load(spark: SparkSession, data_dir: str):
    nodes = read_table(spark, data_dir, "graph_nodes")
    edges = read_table(spark, data_dir, "graph_edges")
    return nodes, edges


def _clean(spark: SparkSession, data_dir: str, rel_types=None):
    n, rels, _ = import_graph(*_load(spark, data_dir), rel_types=rel_types)
    return n, rels


FOLLOWS = ("FOLLOWS",)


def graph_bulk_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)[1]


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees(_clean(spark, data_dir)[1])


def graph_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(*_load(spark, data_dir))


def graph_to_adjacency_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    n, rels = _clean(spark, data_dir)
    return adjacency_docs(n, rels)


def k_hop_reach_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return k_hop_reach(materialize(follow_arcs(_clean(spark, data_dir, FOLLOWS)[1])))


def shortest_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return hops_to_target(materialize(follow_arcs(_clean(spark, data_dir, FOLLOWS)[1])))


def weighted_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return cheapest_paths(materialize(_clean(spark, data_dir, FOLLOWS)[1]))


def connected_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    n, rels = _clean(spark, data_dir)
    return connected_components(n, materialize(rels.select("src", "dst")))


def strongly_connected_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    n, rels = _clean(spark, data_dir, FOLLOWS)
    return strongly_connected_components(persons(n), follow_arcs(rels))


def pagerank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    n, rels = _clean(spark, data_dir, FOLLOWS)
    return pagerank(persons(n), follow_arcs(rels))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    n, rels = _clean(spark, data_dir, FOLLOWS)
    return triangles(persons(n), follow_arcs(rels))


def k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    n, rels = _clean(spark, data_dir, FOLLOWS)
    return core_numbers(persons(n), follow_arcs(rels))


def label_propagation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    n, rels = _clean(spark, data_dir, FOLLOWS)
    return label_propagation(persons(n), follow_arcs(rels))


def follow_recommendations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_recommendations(follow_arcs(_clean(spark, data_dir, FOLLOWS)[1]))


def mutual_follows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual_follows(_clean(spark, data_dir, FOLLOWS)[1])


def neighborhood_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    n, rels = _clean(spark, data_dir, FOLLOWS)
    return neighborhood_sizes(persons(n), follow_arcs(rels))


def tag_cooccurrence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_cooccurrence(_clean(spark, data_dir, ("TAGGED",))[1])


def tag_trending_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    n, rels = _clean(spark, data_dir, ("LIKES", "TAGGED"))
    return trending_tags(n, rels)


def betweenness_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    n, rels = _clean(spark, data_dir, FOLLOWS)
    return betweenness_approx(persons(n), follow_arcs(rels))


def influencers_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    n, rels = _clean(spark, data_dir, FOLLOWS)
    arcs = materialize(follow_arcs(rels))
    return influencers(n, arcs, pagerank(persons(n), arcs))


def degree_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_histogram(_clean(spark, data_dir)[1])
