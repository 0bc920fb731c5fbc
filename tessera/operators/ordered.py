"""Running extremes along each key's order, without one window partition per key.

Replays need, for every row, facts about earlier or later rows of the same
key: the last state-fixing command at or before it, the next one after it.
A window partitioned by the key alone would put a hot key in one task.  Here
the key's rows are also cut into buckets (e.g. the hour of the row), the
extreme is taken inside each (key, bucket) window, and the part coming from
other buckets is carried over from a per-bucket summary table, whose window
over buckets is small.

The values must grow with the order (a struct of the ordering columns, or a
timestamp), so that "the last X before" is a maximum and "the next X after"
is a minimum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How many keys are treated as busy at most, and the rows of a key that a task takes whole anyway.
BUSY_KEYS = 1_000
BUSY_ROWS = 1_000

# Kinds of running extreme: (aggregate, frame within the bucket, frame over buckets).
_KINDS = {
    "max_upto": ("max", (Window.unboundedPreceding, Window.currentRow), "before"),
    "max_before": ("max", (Window.unboundedPreceding, -1), "before"),
    "min_after": ("min", (1, Window.unboundedFollowing), "after"),
}


def busiest_keys(df: DataFrame, keys: Sequence[str], *facts: Column) -> DataFrame:
    """The thousand keys with most rows, over a thousand each, with aggregates ``facts`` of their rows.

    Small enough to broadcast at any data size.  Every other key has less than a
    thousandth of all rows (or a thousand), so a task can take it whole.
    """
    return (df.groupBy(*keys).agg(F.count("*").alias("_n"), *facts).filter(F.col("_n") > BUSY_ROWS)
            .orderBy(F.desc("_n")).limit(BUSY_KEYS).drop("_n"))


def running_extremes(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                     specs: Sequence[tuple[str, Column, str]]) -> DataFrame:
    """Add one column per ``(name, value, kind)``; kind is ``max_upto``,
    ``max_before`` or ``min_after`` (nulls are ignored).

    One shuffle places rows by (key, bucket) for the in-bucket windows; the
    per-bucket summary is aggregated on that same placement, and only the
    small summary moves to carry values between buckets.
    """
    keys = list(keys)
    rows = df.withColumn("_bucket", bucket)
    for name, value, _ in specs:
        rows = rows.withColumn(f"_v_{name}", value)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    for name, _, kind in specs:
        agg, frame, _ = _KINDS[kind]
        fn = F.max if agg == "max" else F.min
        rows = rows.withColumn(f"_l_{name}", fn(f"_v_{name}").over(in_bucket.rowsBetween(*frame)))
    summary_aggs = []
    for name, _, kind in specs:
        fn = F.max if _KINDS[kind][0] == "max" else F.min
        summary_aggs.append(fn(f"_v_{name}").alias(f"_s_{name}"))
    summary = rows.groupBy(*keys, "_bucket").agg(*summary_aggs)
    over_buckets = Window.partitionBy(*keys).orderBy("_bucket")
    for name, _, kind in specs:
        agg, _, direction = _KINDS[kind]
        fn = F.max if agg == "max" else F.min
        frame = ((Window.unboundedPreceding, -1) if direction == "before"
                 else (1, Window.unboundedFollowing))
        summary = summary.withColumn(f"_c_{name}", fn(f"_s_{name}").over(
            over_buckets.rowsBetween(*frame)))
    rows = rows.join(summary.select(*keys, "_bucket", *[f"_c_{n}" for n, _, _ in specs]),
                     [*keys, "_bucket"])
    for name, _, kind in specs:
        combine = F.greatest if _KINDS[kind][0] == "max" else F.least
        rows = rows.withColumn(name, combine(F.col(f"_l_{name}"), F.col(f"_c_{name}")))
    drop = ["_bucket"] + [f"_{p}_{n}" for n, _, _ in specs for p in ("v", "l", "c")]
    return rows.drop(*drop)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                  counted: Column, name: str) -> DataFrame:
    """Add ``name``: the key's earlier rows for which ``counted`` holds.

    ``bucket`` ascends with ``order``, is never null and bounds what one task
    sorts, as in :func:`running_extremes`.
    """
    keys = list(keys)
    rows = df.withColumn("_one", F.when(counted, 1).otherwise(0))
    earlier = (Window.unboundedPreceding, -1)
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(*earlier)
    over_buckets = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(*earlier)
    carried = (rows.groupBy(*keys, bucket).agg(F.sum("_one").alias("_all"))
               .select(*keys, bucket, F.coalesce(F.sum("_all").over(over_buckets), F.lit(0)).alias("_carried")))
    return (rows.withColumn("_own", F.coalesce(F.sum("_one").over(in_bucket), F.lit(0)))
            .join(carried, [*keys, bucket])
            .withColumn(name, F.col("_own") + F.col("_carried")).drop("_one", "_own", "_carried"))
