"""Similar items among many, found through shared hash keys and confirmed in blocks.

Items that share a key (a band of a signature) are compared by a cheap
estimate; the components of pairs that *may* be similar are groups that hold
every similar pair; inside a group the full data decide.  No step lists the
pairs of a group: a large group is cut into blocks, every two blocks meet in
one cell, and a cell returns a spanning forest of what it has linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import components
from tessera.operators.iterate import materialize

# Members of one block: a cell holds two blocks at most.
BLOCK = 512


def in_cells(members: DataFrame, key: str, size: str, item: str = "id") -> DataFrame:
    """Deal the members of each ``key`` to cells (columns ``cell_i``, ``cell_j``).

    ``size`` is the number of the key's members.  Any two members share at
    least one cell.  ``block`` is a member's own block, of ``blocks``.
    """
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(item, F.lit("block")), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1),
                      lambda j: (j != F.col("block")) | (blocks == 1))
    return (members.withColumn("blocks", blocks).withColumn("block", own).withColumn("_other", F.explode(others))
            .withColumn("cell_i", F.least("block", "_other"))
            .withColumn("cell_j", F.greatest("block", "_other")).drop("_other"))


def by_cell(cells: DataFrame, key: str, work: Callable[[pd.DataFrame], pd.DataFrame | None],
            schema: str) -> DataFrame:
    """Run ``work`` on the rows of every cell; None stands for no rows.

    Rows stream in cell order, so thousands of small cells cost one pass.
    """
    keys = [key, "cell_i", "cell_j"]

    def whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            marks = batch[keys].to_numpy()
            if held and (held[-1][keys].to_numpy()[-1] != marks[0]).any():
                yield pd.concat(held, ignore_index=True)
                held = []
            changes = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
            if len(changes):
                yield pd.concat([*held, batch[:changes[0]]], ignore_index=True)
                for begin, end in zip(changes[:-1], changes[1:]):
                    yield batch[begin:end]
                held = [batch[changes[-1]:]]
            else:
                held.append(batch)
        if held:
            yield pd.concat(held, ignore_index=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready, rows = [], 0
        for cell in whole_cells(batches):
            found = work(cell)
            if found is not None and len(found):
                ready.append(found)
                rows += len(found)
            if rows > 10_000:
                yield pd.concat(ready, ignore_index=True)
                ready, rows = [], 0
        if ready:
            yield pd.concat(ready, ignore_index=True)

    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a spanning forest of a graph given as a symmetric boolean matrix."""
    free = np.ones(len(linked), dtype=bool)
    parents, children = [], []
    for root in range(len(linked)):
        if not free[root]:
            continue
        free[root] = False
        queue = [root]
        while queue:
            at = queue.pop()
            new = np.flatnonzero(linked[at] & free)
            free[new] = False
            parents += [at] * len(new)
            children += new.tolist()
            queue += new.tolist()
    return np.array(parents, dtype=int), np.array(children, dtype=int)


def forest_rows(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame | None:
    if not linked.any():
        return None
    a, b = forest(linked)
    return pd.DataFrame({"a": ids[a], "b": ids[b]})


def candidate_groups(sketches: DataFrame, may_link: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """(id, group, group_size) such that all similar items share a group.

    ``sketches`` has ``id``, ``keys`` (array of long) and what ``may_link``
    reads: given the rows of a cell it returns a symmetric boolean matrix of
    pairs that are not ruled out.  Items alone in their group are left out.
    """
    keyed = sketches.select("id", F.explode("keys").alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    # The items of crowded keys are few: only they carry their sketches along.
    members = keyed.join(crowded, "key").join(sketches.drop("keys"), "id")

    def compare(cell: pd.DataFrame) -> pd.DataFrame | None:
        return forest_rows(cell["id"].to_numpy(), may_link(cell)) if len(cell) > 1 else None

    edges = by_cell(in_cells(members, "key", "n"), "key", compare, "a long, b long")
    groups = materialize(components(edges.distinct()).toDF("id", "group"))
    return groups.join(groups.groupBy("group").agg(F.count("*").alias("group_size")), "group")
