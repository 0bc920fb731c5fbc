"""Exact top-k per group without funnelling a large group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank", salt: Column | None = None,
          buckets: int = 64) -> DataFrame:
    """Keep the ``k`` first rows of every group under a total ``order``.

    With a ``salt`` (a hash of the row's identity) the group is first cut into
    ``buckets`` slices, each slice keeps its own top ``k``, and only those
    survivors are ranked per group.  The result is exact because the top k of
    a union is the top k of the slices' top k; a group that holds a third of
    all rows is ranked by ``buckets`` tasks instead of one.
    ``order`` must be total (end with a unique tie-breaker).
    """
    group = list(group)
    if salt is not None:
        sliced = df.withColumn("_slice", F.pmod(salt, F.lit(buckets)))
        w_slice = Window.partitionBy(*group, "_slice").orderBy(*order)
        df = (sliced.withColumn("_r", F.row_number().over(w_slice))
              .filter(F.col("_r") <= k).drop("_r", "_slice"))
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))
