"""Hard negatives: for each anchor and positive, close vectors of other labels.

Scores are exact inner products of whole numbers.  Anchors and candidates meet
in the cells of a grid; a task takes the anchors of its cell and then the
candidates in tiles, and multiplies tiles by Strassen's recursion: seven
products of half tiles in place of eight, with zeros where a tile can't be
halved.  It keeps what may still be among an anchor's best; the best of a few
rows from every cell are the best of all.

The first pass compares anchors with their own label only and finds the
positives.  Their scores set the window that the second pass fills.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.iterate import materialize

SCALE = 256
# Scores of up to 4,096 smaller components fit 64 bits.
LARGEST = 2 ** 25
TILE = 4096
ANCHOR_TILE = 512
# Rows that a cell of the grid gets at most, on average.
CELL_ANCHORS, CELL_CANDIDATES = 16_384, 65_536
_LEAF = 16
_NONE = np.iinfo(np.int64).min + 1


def _percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of whole numbers, rounded down, in steps that don't overflow."""
    return scores // 100 * percent + scores % 100 * percent // 100


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two matrices of 64-bit integers."""
    rows, inner, columns = len(a), len(b), b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return strassen(a, b)[:rows, :columns]
    m, k, n = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    product = np.empty((rows, columns), dtype=np.int64)
    product[:m, :n] = p1 + p4 - p5 + p7
    product[:m, n:] = p3 + p5
    product[m:, :n] = p2 + p4
    product[m:, n:] = p1 - p2 + p3 + p6
    return product


def _whole(vectors: pd.Series) -> np.ndarray:
    """Scaled vectors side by side, shorter ones filled up with zeros."""
    sizes = vectors.map(len).to_numpy()
    flat = np.floor(np.concatenate(vectors.to_list()).astype(np.float64) * SCALE).astype(np.int64)
    whole = np.zeros((len(sizes), sizes.max()), dtype=np.int64)
    whole[np.arange(sizes.max()) < sizes[:, None]] = flat
    return whole


def _scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    dims = max(anchors.shape[1], candidates.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, dims - x.shape[1]))) for x in (anchors, candidates))
    return strassen(a, np.ascontiguousarray(b.T))


class Best:
    """The first ``k`` (score, id) of every slot: high scores first, then small ids."""

    def __init__(self, slots: int, k: int):
        self.scores = np.full((slots, k), _NONE)
        self.ids = np.zeros((slots, k), dtype=np.int64)

    def merge(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a row of new entries per slot; a score of ``_NONE`` is no entry."""
        k = self.scores.shape[1]
        scores = np.hstack((self.scores[slots], scores))
        ids = np.hstack((self.ids[slots], ids))
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[slots] = np.take_along_axis(scores, order, axis=1)
        self.ids[slots] = np.take_along_axis(ids, order, axis=1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slots, places = np.nonzero(self.scores != _NONE)
        return slots, self.ids[slots, places], self.scores[slots, places]


def _in_grid(anchors: DataFrame, candidates: DataFrame, own_label: bool, work: Callable, schema: str) -> DataFrame:
    """Run ``work(anchors)`` over a grid in which each anchor meets each candidate in one cell.

    With ``own_label`` only rows of one label meet.  What ``work`` returns gets
    the cell's candidates in tiles, by ``take``, and then tells its ``rows``.
    """
    tasks = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = candidates.count()

    def grid(n_anchors: Column, n_candidates: Column) -> dict[str, Column]:
        down = F.greatest(F.ceil(n_anchors / CELL_ANCHORS), F.lit(1))
        # Few large groups are cut further, down to a tile, so that every task has work.
        share = F.least(F.ceil(n_candidates * tasks / max(total, 1) / down), F.ceil(n_candidates / TILE))
        across = F.greatest(F.ceil(n_candidates / CELL_CANDIDATES), share, F.lit(1))
        return {"_down": down.cast("int"), "_across": across.cast("int")}

    if own_label:
        group = ["label"]
        n_anchors = anchors.groupBy("label").agg(F.count("*").alias("a"))
        n_candidates = candidates.groupBy("label").agg(F.count("*").alias("c"))
        cuts = n_anchors.join(n_candidates, "label").withColumns(grid(F.col("a"), F.col("c"))).drop("a", "c")
        anchors, candidates = anchors.join(cuts, "label"), candidates.join(cuts, "label")
    else:
        group = []
        cuts = grid(F.lit(anchors.count()), F.lit(total))
        anchors, candidates = anchors.withColumns(cuts), candidates.withColumns(cuts)

    def dealt(rows: DataFrame, own: str, other: str, is_candidate: bool) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .withColumn("_candidate", F.lit(is_candidate)))

    cells = dealt(anchors, "_down", "_across", False).unionByName(
        dealt(candidates, "_across", "_down", True), allowMissingColumns=True)
    keys = [*group, "_down", "_across"]
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, state, held = None, None, []

        def close() -> pd.DataFrame:
            if held:
                state.take(pd.concat(held))
            return state.rows()

        for batch in batches:
            for key, rows in batch.groupby([*keys, "_candidate"], sort=False):
                if key[:-1] != cell:
                    if state:
                        yield close()
                    cell, state, held = key[:-1], None, []
                if not key[-1]:
                    held.append(rows)
                    continue
                if state is None:
                    if not held:
                        continue
                    state, held = work(pd.concat(held)), []
                held.append(rows)
                if sum(map(len, held)) >= TILE:
                    state.take(pd.concat(held))
                    held = []
        if state:
            yield close()

    return cells.repartition(tasks, *keys).sortWithinPartitions(*keys, "_candidate", "id").mapInPandas(run, schema)


class _Positives:
    """The best other rows of each anchor's label."""

    def __init__(self, anchors: pd.DataFrame, k: int):
        self.ids, self.vectors = anchors["id"].to_numpy(), _whole(anchors["embedding"])
        self.best = Best(len(anchors), k)

    def take(self, tile: pd.DataFrame) -> None:
        ids, vectors = tile["id"].to_numpy(), _whole(tile["embedding"])
        for begin in range(0, len(self.ids), ANCHOR_TILE):
            own = self.ids[begin:begin + ANCHOR_TILE]
            scores = _scores(self.vectors[begin:begin + ANCHOR_TILE], vectors)
            scores[own[:, None] == ids] = _NONE
            k = min(self.best.scores.shape[1], len(ids))
            # Candidates come by id, and a stable sort keeps it so among equals.
            first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            self.best.merge(np.arange(begin, begin + len(own)), np.take_along_axis(scores, first, axis=1), ids[first])

    def rows(self) -> pd.DataFrame:
        slots, ids, scores = self.best.rows()
        return pd.DataFrame({"anchor_id": self.ids[slots], "other_id": ids, "score": scores})


class _Negatives:
    """The best rows of other labels within the window of each anchor and positive."""

    def __init__(self, anchors: pd.DataFrame, k: int, low: int, high: int):
        self.ids, self.vectors = anchors["id"].to_numpy(), _whole(anchors["embedding"])
        self.labels = anchors["label"].to_numpy()
        self.anchor = np.repeat(np.arange(len(anchors)), anchors["positive_ids"].map(len))
        self.positive = np.concatenate(anchors["positive_ids"].to_list())
        self.score = np.concatenate(anchors["positive_scores"].to_list())
        self.least, self.most = -_percent(-self.score, low), _percent(self.score, high)
        self.best = Best(len(self.score), k)

    def take(self, tile: pd.DataFrame) -> None:
        ids, vectors, labels = tile["id"].to_numpy(), _whole(tile["embedding"]), tile["label"].to_numpy()
        k = self.best.scores.shape[1]
        for begin in range(0, len(self.ids), ANCHOR_TILE):
            own = slice(begin, begin + ANCHOR_TILE)
            scores = _scores(self.vectors[own], vectors)
            scores[self.labels[own, None] == labels] = _NONE
            order = np.argsort(-scores, axis=1, kind="stable")
            falling = np.take_along_axis(scores, order, axis=1)
            slots = np.flatnonzero((self.anchor >= begin) & (self.anchor < begin + len(scores)))
            rows = self.anchor[slots] - begin
            first = np.array([np.searchsorted(-falling[r], -self.most[s]) for r, s in zip(rows, slots)], dtype=int)
            places = first[:, None] + np.arange(k)
            inside = places < len(ids)
            places = np.minimum(places, len(ids) - 1)
            found = falling[rows[:, None], places]
            found[~inside | (found < self.least[slots, None])] = _NONE
            self.best.merge(slots, found, ids[order[rows[:, None], places]])

    def rows(self) -> pd.DataFrame:
        slots, ids, scores = self.best.rows()
        return pd.DataFrame({"anchor_id": self.ids[self.anchor[slots]], "positive_id": self.positive[slots],
                             "positive_score": self.score[slots], "other_id": ids, "score": scores})


def _first(found: DataFrame, group: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column | None = None, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """The ``negatives`` best rows of other labels for each anchor and each of its ``positives``.

    Components are scaled by 256 and rounded down, and rows are scored by their
    inner product with the anchor; higher scores come first, then smaller
    vec_ids.  Positives are the anchor's best other rows of its label.  A
    negative's score is from ``low`` to ``high`` percent of the positive's, so a
    positive with a score below zero has none.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Rows take no part if
    one of these is null, or if a component is null, not finite or 131,072 or
    more.  Rows with one vec_id count as one, that with the least label and
    vector.  Vectors of unequal length are compared as if filled up with zeros.
    ``anchor`` says which rows are anchors: by default those whose vec_id is
    divisible by 100.  Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST / SCALE))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fits
    anchor = F.col("vec_id") % 100 == 0 if anchor is None else anchor
    rows = materialize(vectors.filter(usable).groupBy("vec_id")
                       .agg(F.min(F.struct("label", "embedding")).alias("v"))
                       .select("vec_id", "v.label", "v.embedding")
                       .select(F.col("vec_id").alias("id"), "label", "embedding", anchor.alias("anchor")))
    anchors, rows = rows.filter("anchor").drop("anchor"), rows.drop("anchor")
    alike = _in_grid(anchors, rows, True, lambda a: _Positives(a, positives),
                     "anchor_id long, other_id long, score long")
    best = (_first(alike, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id"))
            .agg(F.collect_list(F.struct("other_id", "score")).alias("p"))
            .select("id", F.col("p.other_id").alias("positive_ids"), F.col("p.score").alias("positive_scores")))
    found = _in_grid(materialize(anchors.join(best, "id")), rows, False,
                     lambda a: _Negatives(a, negatives, low, high),
                     "anchor_id long, positive_id long, positive_score long, other_id long, score long")
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
