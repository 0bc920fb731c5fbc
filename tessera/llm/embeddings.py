"""Near-duplicate vectors found through randomly rotated binary codes.

A unit vector is rotated at random and only the signs of its coordinates are
stored, with one correction factor: the inner product of the vector and its
own code.  For another vector q, ``<q, code> / factor`` estimates the cosine
without bias, and the factor also gives the width of the estimate's confidence
interval.  Pairs whose upper bound reaches the wanted cosine are recomputed
exactly in double precision; the others are ruled out.

Bits of the same codes, cut into bands, serve as hash keys that bring likely
pairs together (:mod:`tessera.llm.neighbours`), so the vectors of a label are
never compared all with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.neighbours import by_cell, candidate_groups, forest, in_cells
from tessera.llm.shingles import mix
from tessera.llm.tables import read_table
from tessera.operators.components import components
from tessera.operators.iterate import materialize

BITS = 512
# Bits of a band.  About log2 of the vectors per label keeps bands selective;
# at cosine 0.98 a pair misses all 32 bands of 16 bits once in a million times.
BAND_BITS = 16
# Half width of the confidence interval in standard deviations.
DEVIATIONS = 6.0


@lru_cache(maxsize=8)
def rotation(dims: int) -> np.ndarray:
    """``dims`` x BITS matrix: random rotations side by side, the same everywhere."""
    rng = np.random.default_rng(dims)
    turns = [np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(-(-BITS // dims))]
    return np.hstack(turns)[:, :BITS].astype(np.float32)


def unit_vectors(column: pd.Series) -> np.ndarray:
    vectors = np.stack([np.asarray(v, dtype=np.float64) for v in column])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of huge values overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    places = np.int64(1) << np.arange(BAND_BITS)
    for batch in batches:
        for dims, rows in batch.groupby(batch["embedding"].map(len), sort=False):
            turned = unit_vectors(rows["embedding"]).astype(np.float32) @ rotation(dims)
            signs = turned > 0
            bands = signs[:, :BITS // BAND_BITS * BAND_BITS].reshape(len(rows), -1, BAND_BITS) @ places
            kind = rows["kind"].to_numpy().view(np.uint64)[:, None]
            keys = mix(mix(kind) + (bands.astype(np.uint64) << np.uint64(16))
                       + np.arange(bands.shape[1], dtype=np.uint64))
            yield pd.DataFrame({
                "id": rows["id"], "kind": rows["kind"], "embedding": rows["embedding"],
                "keys": list(keys.view(np.int64)),
                "code": [c.tobytes() for c in np.packbits(signs, axis=1)],
                "factor": np.abs(turned).sum(axis=1)})


def _may_link(cell: pd.DataFrame, cosine: float) -> np.ndarray:
    """Pairs whose upper confidence bound reaches ``cosine``."""
    kinds = cell["kind"].to_numpy()
    if (kinds != kinds[0]).any():  # two labels' keys clash once in 2**64 times: leave all to the exact check
        return np.equal.outer(kinds, kinds) & ~np.eye(len(cell), dtype=bool)
    vectors = unit_vectors(cell["embedding"]).astype(np.float32)
    dims = vectors.shape[1]
    turned = vectors @ rotation(dims)
    codes = np.frombuffer(b"".join(cell["code"]), dtype=np.uint8).reshape(len(cell), -1)
    signs = np.unpackbits(codes, axis=1)[:, :BITS].astype(np.float32) * 2 - 1
    factor = cell["factor"].to_numpy()
    estimate = turned @ signs.T / factor
    # What the code holds besides its vector points in a random direction: seen
    # from a vector at the wanted cosine it adds this much noise.
    share = np.minimum(factor ** 2 / (BITS * max(BITS / dims, 1.0)), 1.0)
    noise = np.sqrt((1 - share) / share * max(1 - cosine ** 2, 0.0) / max(dims - 1, 1))
    possible = estimate + DEVIATIONS * noise >= cosine
    possible |= possible.T
    np.fill_diagonal(possible, False)
    return possible


def _links(cell: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Exact links: a spanning forest (a, b), and link counts (a, null, links)."""
    vectors = unit_vectors(cell["embedding"])
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    ids, block = cell["id"].to_numpy(), cell["block"].to_numpy()
    a, b = forest(linked)
    # Two members of one block meet in many cells; the block's cell with its
    # next block (the last one's: with the first) is the one that counts them.
    i, j, blocks = (int(cell[c].iloc[0]) for c in ("cell_i", "cell_j", "blocks"))
    counted = np.not_equal.outer(block, block)
    for own, partner in ((i, j), (j, i)):
        if (own + 1) % blocks == partner:
            counted |= np.logical_and.outer(block == own, block == own)
    links = (linked & counted) @ cell["copies"].to_numpy()
    some = links > 0
    return pd.DataFrame({"a": np.concatenate((ids[a], ids[some])),
                         "b": pd.array(np.concatenate((ids[b], np.zeros(some.sum(), int))), dtype="Int64"),
                         "links": np.concatenate((np.zeros(len(a), int), links[some]))})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors of one label (not null) and length are linked from ``cosine`` on.
    ``n_links`` counts a vector's direct links, ``component_id`` is the smallest
    vec_id reachable.  Vectors that are null, empty, zero or hold null or
    non-finite components are linked with nothing.  ``vec_id`` is unique and
    not null.  Equal vectors are one item with a number of copies.
    """
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").alias("id"), "label", "embedding")
    items = (rows.filter(usable).groupBy("label", "embedding")
             .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    kind = F.xxhash64("label", F.size("embedding")).alias("kind")
    vector_type = vectors.schema["embedding"].dataType.simpleString()
    encoded = materialize(items.select("id", kind, "embedding").mapInPandas(
        _encode, f"id long, kind long, embedding {vector_type}, keys array<long>, code binary, "
                 "factor double"))
    groups = candidate_groups(encoded, partial(_may_link, cosine=cosine))
    cells = in_cells(groups.join(items, "id"), "group", "group_size")
    found = materialize(by_cell(cells, "group",
                                partial(_links, cosine=cosine), "a long, b long, links long"))
    linked = components(found.filter("links = 0")).toDF("first_id", "component")
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    per_item = (items.select("label", "embedding", F.col("id").alias("first_id"), "copies")
                .join(linked, "first_id", "left").join(counts, "first_id", "left"))
    component = F.coalesce("component", "first_id", "id")
    usable_rows = rows.withColumn("label", F.when(usable, F.col("label")))
    return (usable_rows.join(per_item, ["label", "embedding"], "left")
            .select(F.col("id").alias("vec_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
                    .cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
