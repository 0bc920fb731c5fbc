"""Helpers for iterative DataFrame algorithms (graph traversals, fixpoints).

Every round of an iterative plan adds to its lineage; without a cut the
plans grow until planning dominates and a lost executor recomputes every
earlier round.  Each round is therefore checkpointed into the cluster's
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import scratch_path, shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared folder, cutting its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    For rounds that join a result with one derived from it: a checkpoint carries
    the estimated size along, which squares with every such join until planning
    no longer ends.  A table's size is that of its files.
    """
    path = scratch_path(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hold(df: DataFrame, *keys: str) -> DataFrame:
    """Cache ``df``, dealt to tasks and sorted by ``keys``, for rounds that join it by them.

    A checkpoint forgets how its rows were dealt, so every join would shuffle them
    anew.  Merged with the rows held here, only the other side moves.  The caller
    ends it with ``unpersist()``.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = df.repartition(parts, *keys).sortWithinPartitions(*keys).persist()
    held.count()
    return held
