"""Near-duplicate documents by SuperMinHash signatures.

Every shingle of a document draws a permutation of the signature's registers
and offers each register its rank there plus a random fraction; a register
keeps the least offer.  A document's shingles thus fill different registers
first, which gives lower variance than independent hashes, and the ranks are
visited in ascending order, so a document is done as soon as all its registers
are filled: a long text needs a few ranks only.  The permutations are
``(start + rank * step) mod m`` for a prime number of registers m: any two
registers get any two different ranks equally often, which is all that the
estimate and its variance depend on.

Documents that share a band of registers are compared by their signatures,
and the groups of possible duplicates by their full shingle sets
(:mod:`tessera.llm.neighbours`).  Documents with equal sets are one item from
the start, so thousands of exact copies cost as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.neighbours import by_cell, candidate_groups, forest_rows, in_cells
from tessera.llm.rows import distinct_texts, each_copy, ids_are_unique, numbered, with_numbers
from tessera.llm.shingles import chunks, mix, shingle_sets
from tessera.llm.tables import read_table
from tessera.operators.components import components
from tessera.operators.iterate import materialize

REGISTERS = 163          # prime
BANDS, ROWS = 32, 5      # at similarity 0.8 a pair shares no band once in 300,000 times
_FREE = np.uint32(0xFFFFFFFF)
_SKETCH = "id long, n_shingles long, set_a long, set_b long, keys array<long>, signature binary"


def signatures(values: np.ndarray, counts: np.ndarray, m: int = REGISTERS) -> np.ndarray:
    """SuperMinHash registers (documents x m) of shingle sets laid end to end."""
    n_docs = len(counts)
    best = np.full(n_docs * m, _FREE, dtype=np.uint32)
    owner = np.repeat(np.arange(n_docs), counts)
    draw = mix(values + np.uint64(0x5851F42D4C957F2D))
    step = (draw % np.uint64(m - 1)).astype(np.int64) + 1
    at = ((draw >> np.uint64(32)) % np.uint64(m)).astype(np.int64)
    for rank in range(m):
        if not len(owner):
            break
        register = owner * m + at
        free = np.flatnonzero(best[register] == _FREE)
        chance = (mix(values[free] + np.uint64(rank + 1)) >> np.uint64(33)).astype(np.uint32)
        np.minimum.at(best, register[free], chance)
        at = (at + step) % m
        open_docs = (best.reshape(n_docs, m) == _FREE).any(axis=1)
        if not open_docs.all():
            go_on = open_docs[owner]
            owner, at, step, values = owner[go_on], at[go_on], step[go_on], values[go_on]
    return best.reshape(n_docs, m)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = registers[:, :BANDS * ROWS].astype(np.uint64).reshape(-1, BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for i in range(ROWS):
        key = mix(key * np.uint64(31) + parts[:, :, i])
    return key.view(np.int64)


def _utf8(texts: pd.Series) -> list[bytes]:
    return [t.encode() if isinstance(t, str) else b"" for t in texts]


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Set size, 128-bit set hash, band keys and signature bytes per document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = _utf8(batch["text"])
            for part in chunks(texts):
                values, counts = shingle_sets(texts[part], words)
                ends = np.concatenate(([0], np.cumsum(counts)))
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(v, dtype=np.uint64)))
                        for v in (values, mix(values + np.uint64(7)))]
                regs = signatures(values, counts)
                keys = band_keys(regs)
                some = counts > 0
                yield pd.DataFrame({
                    "id": batch["id"].to_numpy()[part], "n_shingles": counts,
                    "set_a": (sums[0][ends[1:]] - sums[0][ends[:-1]]).view(np.int64),
                    "set_b": (sums[1][ends[1:]] - sums[1][ends[:-1]]).view(np.int64),
                    "keys": [k if s else k[:0] for k, s in zip(keys, some)],
                    "signature": [r.tobytes() for r in (regs & np.uint32(0xFF)).astype(np.uint8)]})

    return docs.select(F.col("doc_id").alias("id"), "text").mapInPandas(run, _SKETCH)


def _may_match(cell: pd.DataFrame, percent: int) -> np.ndarray:
    """Pairs whose signatures don't rule out the similarity (six deviations)."""
    regs = np.frombuffer(b"".join(cell["signature"]), dtype=np.uint8).reshape(len(cell), -1)
    sizes = cell["n_shingles"].to_numpy()
    least = percent / 100
    needed = (least - 6 * (least * (1 - least) / REGISTERS) ** 0.5) * REGISTERS
    same = np.stack([(regs == r).sum(axis=1) for r in regs])
    fits = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
    return (same >= needed) & fits & ~np.eye(len(cell), dtype=bool)


def _common(row: np.ndarray, code: np.ndarray, holders: np.ndarray, n: int) -> np.ndarray:
    """How many codes every two of ``n`` rows share, from entries sorted by code.

    Codes of few rows are counted pair by pair, the others by matrix products.
    """
    few = 32
    common = np.zeros(n * n, dtype=np.int64)
    rare = holders[code] <= few
    at, which = row[rare], code[rare]
    for gap in range(1, few):
        same = which[gap:] == which[:-gap]
        if not same.any():
            break
        common += np.bincount(at[:-gap][same] * n + at[gap:][same], minlength=n * n)
    common = common.reshape(n, n)
    common += common.T
    at, which = row[~rare], np.unique(code[~rare], return_inverse=True)[1]
    width = 4096
    for begin in range(0, int(which.max(initial=-1)) + 1, width):
        part = slice(*np.searchsorted(which, [begin, begin + width]))
        has = np.zeros((n, width), dtype=np.float32)  # exact for counts below 2**24
        has[at[part], which[part] - begin] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def _matches(cell: pd.DataFrame, percent: int) -> pd.DataFrame | None:
    """A spanning forest of the pairs whose full sets reach the similarity."""
    if len(cell) < 2:
        return None
    sets = [np.frombuffer(s, dtype=np.uint64) for s in cell["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, codes, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(codes, kind="stable")
    codes, row = codes[order], np.repeat(np.arange(len(sets)), sizes)[order]
    both = _common(row, codes, holders, len(sets))
    linked = 100 * both >= percent * (np.add.outer(sizes, sizes) - both)
    np.fill_diagonal(linked, False)
    return forest_rows(cell["id"].to_numpy(), linked)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """The rows of ``docs`` (id, text and others) with their shingle sets for texts."""
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", shingles binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = _utf8(batch["text"])
            for part in chunks(texts):
                values, counts = shingle_sets(texts[part], words)
                ends = np.cumsum(counts)
                yield (batch[part].drop(columns="text")
                       .assign(shingles=[values[e - n:e].tobytes() for e, n in zip(ends, counts)]))

    return docs.mapInPandas(run, schema)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more.  ``component_id`` is the
    smallest doc_id reachable by links; ``kept`` marks its row.  Null and blank
    texts have an empty set and are linked with nothing.  Only ``doc_id`` and
    ``text`` are read, other columns don't matter.

    Rows that share a doc_id are documents of their own, and so are those
    without one.  The latter come last: they are kept, with a null
    ``component_id``, only if nothing they are linked with has an id.
    """
    if ids_are_unique(docs):
        return _near_duplicates(docs, words, percent)
    rows = numbered(docs)
    heads = rows.select(F.col("_row").alias("component_id"), F.col("_id").alias("_head"))
    found = _near_duplicates(distinct_texts(docs, rows), words, percent).join(heads, "component_id")
    return each_copy(found, rows).select(
        "doc_id", "n_shingles", F.col("_head").alias("component_id"),
        (F.col("kept") & ((F.col("_copy") == 1) | (F.col("n_shingles") == 0))).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns."""
    if ids_are_unique(docs):
        copies = _near_duplicates(docs, words, percent).filter("not kept").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    rows = numbered(docs)
    kept = (_near_duplicates(distinct_texts(docs, rows), words, percent).filter("kept")
            .select(F.col("doc_id").alias("_row"), (F.col("n_shingles") == 0).alias("_blank")))
    # The rows' own columns may have any names, so they travel in one.
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_all"))
    # Of equal rows one stays, but blank ones are no copies of each other.
    return (with_numbers(packed, rows.join(kept, "_row"))
            .withColumn("_own", F.when(F.col("_blank"), F.monotonically_increasing_id()))
            .groupBy("_row", "_own").agg(F.min("_all").alias("_first"))
            .select("_first.*"))


def _near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """:func:`near_duplicates` for unique ids."""
    sketches = materialize(sketch(docs, words))
    per_set = ["n_shingles", "set_a", "set_b"]
    items = materialize(
        sketches.filter("n_shingles > 0").groupBy(*per_set)
        .agg(F.min(F.struct("id", "keys", "signature")).alias("first"))
        .select(*per_set, "first.*"))
    groups = candidate_groups(items.select("id", "keys", "n_shingles", "signature"),
                              partial(_may_match, percent=percent))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(groups, "id")
    cells = in_cells(_full_sets(texts, words), "group", "group_size")
    links = by_cell(cells, "group", partial(_matches, percent=percent), "a long, b long")
    linked = components(links).toDF("id", "component_id")
    named = (items.join(linked, "id", "left")
             .select(*per_set, F.coalesce("component_id", "id").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (sketches.select("id", *per_set).join(named, per_set, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked at 0.85 similarity of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)
