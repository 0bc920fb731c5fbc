"""Connected components in a number of rounds that grows with the logarithm.

Each round every vertex joins its first neighbour (or itself), and the graph is
contracted: joined vertices become one, edges inside it vanish.  Vertices of
higher degree come first, so a star collapses at once; among equals the order is
drawn afresh from a hash, so a constant share of a long path goes every round.
The per-round maps shrink with the graph and are composed backwards at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.iterate import materialize


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node with an edge to another node.

    ``component`` is the smallest node id of the component.  Direction,
    repeated edges, self-loops and edges with a null end don't matter.
    """
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b")
    left = materialize(pairs.union(pairs.select("b", "a")).distinct())
    maps = []
    while not left.isEmpty():
        place = F.struct(F.col("a").alias("id"), (-F.floor(F.log2("degree"))).alias("class"))
        degrees = left.groupBy("a").agg(F.count("*").alias("degree")).select("a", place.alias("p"))

        def order(p: str) -> Column:
            return F.struct(F.col(p)["class"].alias("class"),
                            F.xxhash64(F.col(p)["id"], F.lit(len(maps))).alias("h"),
                            F.col(p)["id"].alias("id"))

        near = (left.join(degrees.toDF("b", "q"), "b")
                .groupBy("a").agg(F.min(order("q")).alias("near")))
        joined = materialize(near.join(degrees, "a").select(
            F.col("a").alias("node"), F.least(order("p"), F.col("near"))["id"].alias("to")))
        maps.append(joined)
        left = materialize(
            left.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b")
            .filter("to_a <> to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
    if not maps:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = maps.pop()
    while maps:
        later = roots.toDF("to", "root")
        roots = materialize(maps.pop().join(later, "to", "left")
                            .select("node", F.coalesce("root", "to").alias("to")))
    least = roots.groupBy("to").agg(F.min("node").alias("component"))
    return roots.join(least, "to").select("node", "component")
