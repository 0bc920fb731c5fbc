"""How often a least-recently-used cache of each size would have held the key asked for.

A touch of a key is a hit in a cache of C keys if fewer than C other keys were
touched since its last touch.  This reuse distance is counted for every touch of
the log at once:

1. The log is cut into blocks of consecutive touches.  A touch whose predecessor
   lies in the same block is settled there.
2. Of everything else a block keeps one entry per key: its first and last touch.
   Between a key's last touch in one block and its first in a later one, a key
   counts if it was touched later in the first block, or if an entry in between
   looks back to before that last touch.

The second count asks how many entries come earlier *and* look back further.
Every block is the right half of some intervals of blocks, whose sizes are powers
of two, and the left halves beside them make up all blocks before it.  So an
entry is sorted into one interval per size, not compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.iterate import materialize
from tessera.operators.ordered import running_count
from tessera.operators.ranges import sorted_in_ranges
from tessera.sources.tables import read_table

# Touches that one task holds at a time.
BLOCK = 1 << 20
_BLOCK_SCHEMA = ("item string, block long, first long, last long, later long, "
                 "size_class int, n long")


def _bits(number: Column) -> Column:
    """Binary digits of a whole number, 0 for 0: a touch at this distance is a hit in 2^digits keys."""
    return F.when(number > 0, F.length(F.bin(number))).otherwise(0)


def earlier_and_smaller(values: np.ndarray) -> np.ndarray:
    """For every value, how many earlier ones are smaller.

    The values are sorted bit by bit, highest first.  Two values part at the first
    bit in which they differ; there the larger one counts the smaller ones before it.
    """
    ranks = np.unique(values, return_inverse=True)[1]
    counts = np.zeros(len(values), dtype=np.int64)
    order = np.arange(len(values))
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        now = ranks[order]
        upper = (now >> bit & 1).astype(bool)
        lower_before = np.concatenate(([0], np.cumsum(~upper)))
        group = now >> bit + 1
        begin = np.searchsorted(group, group[upper])
        counts[order[upper]] += lower_before[:-1][upper] - lower_before[begin]
        order = order[np.argsort(now >> bit, kind="stable")]
    return counts


def _block_rows(items: np.ndarray, places: np.ndarray, block: int) -> pd.DataFrame:
    """What a block settles itself (``size_class``, ``n``), and its entries."""
    codes, names = pd.factorize(items)
    n = len(codes)
    by_key = np.argsort(codes, kind="stable")
    same = np.flatnonzero(codes[by_key][1:] == codes[by_key][:-1])
    previous = np.full(n, -1)
    previous[by_key[same + 1]] = by_key[same]
    again = previous >= 0
    # Every touch up to the previous one looks back to before it.
    distances = earlier_and_smaller(previous)[again] - previous[again] - 1
    classes, counts = np.unique(np.frexp(distances)[1], return_counts=True)
    first = np.flatnonzero(~again)
    last = np.zeros(len(names), dtype=np.int64)
    last[codes] = np.arange(n)  # the last assignment stays
    later = np.empty(len(names), dtype=np.int64)
    later[np.argsort(last)] = np.arange(len(names))[::-1]
    entries = pd.DataFrame({"item": names, "block": block, "first": places[first], "last": places[last],
                            "later": later})
    settled = pd.DataFrame({"size_class": classes, "n": counts})
    return pd.concat([entries, settled]).astype(
        {c: "Int64" for c in ("block", "first", "last", "later", "n")} | {"size_class": "Int32"})[
        ["item", "block", "first", "last", "later", "size_class", "n"]]


def _in_blocks(touches: DataFrame, block_size: int) -> DataFrame:
    most = touches.groupBy("part").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 1
    per_part = -(-most // block_size)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, done = [], 0, 0
        for batch in batches:
            while len(batch):
                part, batch = batch[:block_size - size], batch[block_size - size:]
                held.append(part)
                size += len(part)
                if size == block_size:
                    yield close(held, done)
                    held, size, done = [], 0, done + 1
        if held:
            yield close(held, done)

    def close(held: list[pd.DataFrame], done: int) -> pd.DataFrame:
        rows = pd.concat(held)
        return _block_rows(rows["item"].to_numpy(), rows["place"].to_numpy(),
                           int(rows["part"].iloc[0]) * per_part + done)

    return materialize(touches.select("item", "place", "part").mapInPandas(run, _BLOCK_SCHEMA))


def _earlier_entries(rows: pd.DataFrame) -> pd.DataFrame:
    """``within``: entries of the same block that come earlier and look back further."""
    rows = rows.sort_values("first")
    rows["within"] = earlier_and_smaller(rows["previous"].to_numpy())
    return rows


def reuse_classes(commands: DataFrame, block_size: int = BLOCK) -> DataFrame:
    """(size_class, n): how many touches are hits from a cache of 2^size_class keys on.

    First touches of a key are hits in no cache; their size_class is null.
    """
    item = F.concat(F.coalesce(F.col("db").cast("string"), F.lit("")), F.lit(":"), F.col("key"))
    touches = sorted_in_ranges(commands.filter("key is not null").select("ts", "seq", item.alias("item")),
                               ["ts", "seq"])
    blocks = _in_blocks(touches, block_size)
    settled = blocks.filter("item is null").select("size_class", "n")

    by_block = Window.partitionBy("item").orderBy("block")
    entries = blocks.filter("item is not null").select(
        "block", "first",
        F.coalesce(F.lag("last").over(by_block), F.lit(-1)).alias("previous"),
        F.lag("block").over(by_block).alias("previous_block"), F.lag("later").over(by_block).alias("later"))
    entries = materialize(entries.groupBy("block").applyInPandas(
        _earlier_entries, "block long, first long, previous long, previous_block long, later long, within long"))
    new_keys = entries.filter("previous_block is null").agg(F.count("*").alias("n"))

    # Entries before this block that look back further, by intervals of 2^level blocks.
    levels = int(entries.agg(F.max("block")).first()[0] or 0).bit_length()
    spread = (entries.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))) if levels
              else entries.withColumn("level", F.lit(0)).limit(0))
    interval = F.expr("shiftright(block, level)")
    sides = (spread.withColumn("asks", interval % 2 == 1).filter("not asks or previous_block is not null")
             .withColumn("pair", F.shiftright(interval, 1))
             # New keys look back to before everything; dealt by block, no bucket is large.
             .withColumn("bucket", F.coalesce("previous_block", -1 - F.col("block"))))
    counted = running_count(sides, ["level", "pair"], ["previous"], "bucket", ~F.col("asks"), "before")
    before = counted.filter("asks").groupBy("first").agg(F.sum("before").alias("before"))

    upto = Window.orderBy("block")
    sizes = entries.groupBy("block").agg(F.count("*").alias("n"))
    sizes = sizes.select(F.col("block").alias("previous_block"), F.sum("n").over(upto).alias("upto"))
    # Entries of the previous block and those before it all look back further, too.
    distance = F.col("later") + F.col("within") + F.coalesce("before", F.lit(0)) - F.col("upto")
    across = (entries.join(sizes, "previous_block").join(before, "first", "left")
              .select(_bits(distance).alias("size_class"))
              .groupBy("size_class").agg(F.count("*").alias("n")))
    return (settled.unionByName(across).groupBy("size_class").agg(F.sum("n").alias("n"))
            .unionByName(new_keys.select(F.lit(None).cast("int").alias("size_class"), "n")))


def hit_ratio_by_size(commands: DataFrame, block_size: int = BLOCK) -> DataFrame:
    """Hit ratio of a least-recently-used cache of 1, 2, 4, ... keys, up to all keys of the log.

    Every command with a key touches it, whatever it does; the cache starts empty.
    Exact.  A log without keys gives one row for a single key, without a ratio.
    """
    found = materialize(reuse_classes(commands, block_size))
    keys = F.sum(F.when(F.col("size_class").isNull(), F.col("n")))
    totals = found.agg(F.sum("n").alias("n_access"), keys.alias("n_keys"))
    sizes = totals.select("n_access", F.explode(F.sequence(F.lit(0), _bits(F.col("n_keys") - 1))).alias("k"))
    return (sizes.join(found.filter("size_class is not null"), F.col("size_class") <= F.col("k"), "left")
            .groupBy("k", "n_access").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("hits"))
            .select(F.expr("shiftleft(1L, k)").alias("cache_keys"), "n_access",
                    F.expr("try_divide(hits, n_access)").alias("hit_ratio")))


def kv_hit_ratio_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_ratio_by_size(read_table(spark, data_dir, "kv_commands"))
