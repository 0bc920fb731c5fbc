"""Rows sorted over all tasks: exact ranks and as-of joins without a task per group.

A global sort deals rows to tasks by range, so a group that holds a third of all
rows lies in many ranges.  What a range needs from the earlier ones (a count, the
last value) comes from a table with one row per group and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.iterate import materialize
from tessera.operators.joins import join_nulls_equal
from tessera.operators.ordered import running_extremes


def sorted_in_ranges(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df`` sorted over all tasks and stored, with ``place`` (ascending) and ``part``.

    Rows equal in ``order`` share a range: end it with something unique.
    """
    return materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("place", F.monotonically_increasing_id())
                       .withColumn("part", F.spark_partition_id()))


def with_ranks(df: DataFrame, group: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Add ``rank`` (from 1, by ``order``) and ``group_size`` to every row; null groups are groups."""
    group = list(group)
    rows = sorted_in_ranges(df, [*group, *order])
    blocks = rows.groupBy(*group, "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *group, "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy(*group)).alias("group_size"))
    return (join_nulls_equal(rows, blocks, [*group, "part"])
            .withColumn("rank", F.col("before") + F.col("place") - F.col("first") + 1)
            .drop("place", "part", "before", "first"))


def join_as_of(rows: DataFrame, facts: DataFrame, on: Sequence[str], at: str, since: Sequence[str],
               values: Sequence[str]) -> DataFrame:
    """Add to every row the ``values`` of the last fact with its ``on`` at or before the time ``at``.

    ``since`` orders the facts of a key; its first column is compared with ``at``
    and, like ``at`` and ``on``, never null.  Rows without such a fact get nulls.
    Facts and rows are sorted together once; no key needs a task of its own.
    """
    names = rows.columns
    fact = F.struct(*since, *values)
    order = F.struct(*since)
    facts = facts.select(*on, F.col(since[0]).alias("_at"), order.alias("_order"), fact.alias("_fact"))
    asked = rows.select(*on, F.col(at).alias("_at"), F.struct(*names).alias("_row"),
                        F.xxhash64(*names).alias("_salt"))
    both = facts.unionByName(asked, allowMissingColumns=True).withColumn("_asks", F.col("_row").isNotNull())
    sequence = ["_at", "_asks", "_order", "_salt"]
    points = sorted_in_ranges(both, [*on, *sequence])
    found = running_extremes(points, on, ["place"], F.col("part"), [("_last", F.col("_fact"), "max_upto")])
    return found.filter("_asks").select("_row.*", *[F.col("_last")[v].alias(v) for v in values])
