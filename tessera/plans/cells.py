"""Jobs over the sstable rows of a replicated wide-column table.

Input rows (``cell_dump``) carry one write each: a ``cell`` with a value, a
cell ``tombstone``, a ``row_tombstone`` (deletes ``pk, ck``) or a
``partition_tombstone`` (deletes ``pk``), as read from each replica's files.

Merge rules shared by the jobs:

* per cell ``(pk, ck, col)`` the winner among cell and tombstone rows of the
  nodes considered has the greatest ``write_ts``; at equal ``write_ts`` a
  tombstone beats a cell, then the greater value wins (NaN greatest, which is
  Spark's own ordering of doubles);
* a winning cell is shadowed when a row or partition tombstone has a
  ``write_ts`` at or after its own.

Winners are found with a ``max`` over a struct, which Spark aggregates
partially on the map side; the device with a tenth of all rows therefore adds
only one candidate per cell and task to the shuffle.  Tombstone tables are
aggregated to one row per ``(pk, ck)`` or ``pk`` before they are joined back,
so adaptive execution can broadcast them once their real size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timeutil import MICROS_PER_SECOND, floor_div, to_micros
from tessera.operators.joins import join_nulls_equal
from tessera.operators.ordered import running_extremes
from tessera.sources.tables import read_table

COMPACTION_NOW = "2026-02-15T00:00:00Z"
GRACE_SECONDS = 10 * 86_400
READ_AS_OF = "2026-02-08T00:00:00Z"
# Column names of the readings table, in wide-row order.
READING_COLUMNS = ("temp", "hum", "batt", "rssi")
DATA_KINDS = ("cell", "tombstone")
TOMBSTONE_KINDS = ("tombstone", "row_tombstone", "partition_tombstone")


def resolve_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Winner of every cell, with whether a row or partition tombstone shadows it.

    Null clustering keys and columns are keys like any other.
    ``by`` adds grouping columns (``node`` resolves each replica on its own).
    Columns: by..., pk, ck, col, write_ts, is_tomb, value, ttl, shadowed,
    shadow_ts (newest row/partition tombstone, null if none).
    """
    by = list(by)
    data = cells.filter(F.col("kind").isin(*DATA_KINDS))
    winners = data.groupBy(*by, "pk", "ck", "col").agg(F.max(F.struct(
        F.col("write_ts"),
        (F.col("kind") == "tombstone").alias("is_tomb"),
        F.col("value"),
        F.col("ttl"),
    )).alias("w")).select(*by, "pk", "ck", "col", "w.*")
    row_tombs = (cells.filter(F.col("kind") == "row_tombstone")
                 .groupBy(*by, "pk", "ck").agg(F.max("write_ts").alias("rt")))
    part_tombs = (cells.filter(F.col("kind") == "partition_tombstone")
                  .groupBy(*by, "pk").agg(F.max("write_ts").alias("pt")))
    joined = (join_nulls_equal(winners, row_tombs, [*by, "pk", "ck"], "left")
              .join(part_tombs, [*by, "pk"], "left"))
    shadow_ts = F.greatest(F.col("rt"), F.col("pt"))
    return joined.select(
        *by, "pk", "ck", "col", "write_ts", "is_tomb", "value", "ttl",
        (~F.col("is_tomb") & F.coalesce(shadow_ts >= F.col("write_ts"), F.lit(False)))
        .alias("shadowed"),
        shadow_ts.alias("shadow_ts"),
    )


def _expiry_micros() -> F.Column:
    return F.col("write_ts") + F.col("ttl").cast("bigint") * MICROS_PER_SECOND


def compact(cells: DataFrame, now: str = COMPACTION_NOW,
            grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Merge all replicas' rows into one compacted table.

    Writes dated after ``now`` stay too: a table written back must not lose
    them.  Live cells stay cells; expired cells become tombstones dated at their
    expiry; cell, row and partition tombstones older than the grace period
    are purged.  Columns: pk, ck, col, kind, value, write_ts, expire_at.
    """
    now_us = to_micros(now)
    purge_before = now_us - grace_seconds * MICROS_PER_SECOND
    resolved = resolve_cells(cells).withColumn(
        "expiry_us", F.when(F.col("ttl").isNotNull(), _expiry_micros()))
    live = ~F.col("is_tomb") & ~F.col("shadowed")
    expired = live & F.col("expiry_us").isNotNull() & (F.col("expiry_us") <= now_us)
    deletion_us = F.when(F.col("is_tomb"), F.col("write_ts")).when(expired, F.col("expiry_us"))
    expire_at = F.timestamp_micros(F.col("expiry_us"))
    data = resolved.select(
        "pk", "ck", "col",
        F.when(live & ~expired, "cell").when(deletion_us > purge_before, "tombstone")
        .alias("kind"),
        F.when(live & ~expired, F.col("value")).alias("value"),
        "write_ts",
        F.when(~F.col("is_tomb"), expire_at).alias("expire_at"),
    ).filter(F.col("kind").isNotNull())

    row_tombs = (cells.filter(F.col("kind") == "row_tombstone")
                 .groupBy("pk", "ck").agg(F.max("write_ts").alias("write_ts"))
                 .filter(F.col("write_ts") > purge_before)
                 .select("pk", "ck", F.lit(None).cast("string").alias("col"),
                         F.lit("row_tombstone").alias("kind"),
                         F.lit(None).cast("double").alias("value"), "write_ts",
                         F.lit(None).cast("timestamp").alias("expire_at")))
    part_tombs = (cells.filter(F.col("kind") == "partition_tombstone")
                  .groupBy("pk").agg(F.max("write_ts").alias("write_ts"))
                  .filter(F.col("write_ts") > purge_before)
                  .select("pk", F.lit(None).cast("timestamp").alias("ck"),
                          F.lit(None).cast("string").alias("col"),
                          F.lit("partition_tombstone").alias("kind"),
                          F.lit(None).cast("double").alias("value"), "write_ts",
                          F.lit(None).cast("timestamp").alias("expire_at")))
    return data.unionByName(row_tombs).unionByName(part_tombs)


def read_as_of(cells: DataFrame, as_of: str = READ_AS_OF) -> DataFrame:
    """Live cells a read at ``as_of`` would return, merging all replicas.

    Only writes at or before ``as_of`` count; a cell with a TTL is live while
    ``write_ts + ttl`` lies after ``as_of``.  Columns: pk, ck, col, value, write_ts.
    """
    t_us = to_micros(as_of)
    resolved = resolve_cells(cells.filter(F.col("write_ts") <= t_us))
    alive = (~F.col("is_tomb") & ~F.col("shadowed")
             & (F.col("ttl").isNull() | (_expiry_micros() > t_us)))
    return resolved.filter(alive).select("pk", "ck", "col", "value", "write_ts")


def live_cells(cells: DataFrame, now: str = COMPACTION_NOW) -> DataFrame:
    """The ``cell`` rows of the compacted table."""
    return (compact(cells, now).filter(F.col("kind") == "cell")
            .select("pk", "ck", "col", "value", "write_ts", "expire_at"))


def to_cells(wide: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Unpivot wide rows into one row per non-null cell (NaN is a value)."""
    return (wide.unpivot(["pk", "ck"], list(columns), "col", "value")
            .filter(F.col("value").isNotNull())
            .select("pk", "ck", F.lower("col").alias("col"), "value"))


def wide_rows(cells: DataFrame) -> DataFrame:
    """Wide rows of the compacted live cells, with the live-cell count per row.

    One aggregation pivots and counts together, so the cells are shuffled once.
    """
    live = live_cells(cells)
    aggs = [F.max(F.when(F.col("col") == c, F.col("value"))).alias(c) for c in READING_COLUMNS]
    return (live.groupBy("pk", "ck")
            .agg(*aggs, F.count("*").cast("int").alias("n_cells"))
            .select("pk", "ck", *READING_COLUMNS, "n_cells"))


def partition_sizes(cells: DataFrame) -> DataFrame:
    """Raw and compacted size of every partition, with its share of all rows."""
    total = cells.agg(F.count("*")).scalar()
    raw = cells.groupBy("pk").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("node").cast("int").alias("n_nodes"))
    live = (live_cells(cells).groupBy("pk")
            .agg(F.count("*").alias("n_live_cells"),
                 F.countDistinct("ck").alias("n_live_rows")))
    return (raw.join(live, "pk", "left")
            .select("pk", "n_rows", (F.col("n_rows") / total).alias("share"),
                    F.coalesce("n_live_cells", F.lit(0)).alias("n_live_cells"),
                    F.coalesce("n_live_rows", F.lit(0)).alias("n_live_rows"),
                    "n_nodes"))


def tombstone_load(cells: DataFrame) -> DataFrame:
    """Tombstones per partition and node; heavy when reads would scan many."""
    agg = cells.groupBy("pk", "node").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("kind").isin(*TOMBSTONE_KINDS), 1)).alias("n_tombstones"),
        F.count(F.when((F.col("kind") == "cell") & F.col("ttl").isNotNull(), 1))
        .alias("n_expiring"))
    ratio = F.col("n_tombstones") / F.col("n_rows")
    return agg.select("pk", "node", "n_rows", "n_tombstones", "n_expiring",
                      ratio.alias("ratio"),
                      ((ratio > 0.1) & (F.col("n_tombstones") >= 10)).alias("heavy"))


def partition_replicas(cells: DataFrame) -> DataFrame:
    """Distinct nodes holding any row of each partition (pk, replicas, n_replicas)."""
    return (cells.groupBy("pk").agg(F.array_sort(F.collect_set("node")).alias("replicas"))
            .withColumn("n_replicas", F.size("replicas").cast("int")))


def repair_plan(cells: DataFrame) -> DataFrame:
    """Every distinct write that some replica of its partition lacks.

    A write is a distinct ``(pk, ck, col, kind, write_ts, value)``; grouping
    treats nulls as equal and NaN as one value.  The per-write node set is
    bounded by the replica count, so ``collect_set`` stays small.
    """
    writes = (cells.groupBy("pk", "ck", "col", "kind", "write_ts", "value")
              .agg(F.array_sort(F.collect_set("node")).alias("have_nodes")))
    return (writes.join(partition_replicas(cells), "pk")
            .withColumn("missing_nodes", F.array_sort(F.array_except("replicas", "have_nodes")))
            .filter(F.size("missing_nodes") > 0)
            .select("pk", "ck", "col", "kind", "write_ts", "value", "have_nodes",
                    "missing_nodes"))


def write_repair_streams(plan: DataFrame, out_dir: str, files_per_node: int = 64) -> None:
    """Write the repair plan as one folder per target node, of several files."""
    (plan.select(F.explode("missing_nodes").alias("target_node"),
                 "pk", "ck", "col", "kind", "write_ts", "value")
     .repartition("target_node", F.pmod(F.xxhash64("pk", "ck"), F.lit(files_per_node)))
     .write.mode("overwrite").partitionBy("target_node").parquet(out_dir))


def quorum_lag(cells: DataFrame) -> DataFrame:
    """Cells whose merged state is held by no majority of the partition's replicas.

    The merged state ignores TTL and grace.  Each replica's own state applies
    the same rules to its rows alone; a replica without rows for the cell
    holds nothing and never agrees.
    """
    per_node = resolve_cells(cells, by=["node"]).select(
        "pk", "ck", "col", "node",
        (F.col("is_tomb") | F.col("shadowed")).alias("n_deleted"),
        F.col("value").alias("n_value"))
    # The merged winner is the greatest of the per-node winners; the
    # tombstones that may shadow it are the newest over all nodes.
    merged = resolve_cells(cells)
    merged = merged.select(
        "pk", "ck", "col",
        (F.col("is_tomb") | F.col("shadowed")).alias("deleted"),
        F.when(~(F.col("is_tomb") | F.col("shadowed")), F.col("value")).alias("value"),
        F.when(~F.col("shadowed"), F.col("write_ts")).alias("write_ts"))
    agree = F.when(F.col("deleted"), F.col("n_deleted")).otherwise(
        ~F.col("n_deleted") & F.col("n_value").eqNullSafe(F.col("value")))
    counts = (join_nulls_equal(merged, per_node, ["pk", "ck", "col"])
              .groupBy("pk", "ck", "col")
              .agg(F.count(F.when(agree, 1)).cast("int").alias("n_agree")))
    return (join_nulls_equal(merged, counts, ["pk", "ck", "col"], "left")
            .join(partition_replicas(cells).drop("replicas"), "pk")
            .withColumn("n_agree", F.coalesce("n_agree", F.lit(0)))
            .filter(F.col("n_agree") * 2 <= F.col("n_replicas"))
            .select("pk", "ck", "col", "deleted", "value", "write_ts", "n_agree",
                    "n_replicas"))


def write_conflicts(cells: DataFrame) -> DataFrame:
    """Cells written twice at one ``write_ts`` with different values."""
    data = cells.filter(F.col("kind") == "cell")
    conflicts = (data.groupBy("pk", "ck", "col", "write_ts")
                 .agg(F.countDistinct("value").cast("int").alias("n_values"),
                      F.max("value").alias("chosen"))
                 .filter(F.col("n_values") >= 2))
    newest = (cells.filter(F.col("kind").isin(*DATA_KINDS))
              .groupBy("pk", "ck", "col").agg(F.max("write_ts").alias("newest_ts")))
    return (join_nulls_equal(conflicts, newest, ["pk", "ck", "col"])
            .select("pk", "ck", "col", "write_ts", "n_values", "chosen",
                    (F.col("newest_ts") > F.col("write_ts")).alias("superseded")))


def expiry_forecast(cells: DataFrame) -> DataFrame:
    """Distinct expiring writes per expiry hour."""
    writes = (cells.filter((F.col("kind") == "cell") & F.col("ttl").isNotNull())
              .select("pk", "ck", "col", "write_ts", "value", "ttl").distinct())
    hour = F.date_trunc("hour", F.timestamp_micros(_expiry_micros()))
    return (writes.groupBy(hour.alias("expire_hour"))
            .agg(F.count("*").alias("n_writes"), F.countDistinct("pk").alias("n_pk")))


def readings(cells: DataFrame) -> DataFrame:
    """Merged readings: each cell's winner over all nodes if it is a live value.

    TTL and grace are ignored.  NaN values are left out, null ones are readings
    without a value.
    Columns: pk, col, ck, value, write_ts.
    """
    return (resolve_cells(cells)
            .filter(~F.col("is_tomb") & ~F.col("shadowed") & ~F.isnan("value"))
            .select("pk", "col", "ck", "value", "write_ts"))


def hourly_rollup(cells: DataFrame) -> DataFrame:
    """Hourly count, min, max and mean per device and column."""
    r = readings(cells)
    return (r.groupBy("pk", "col", F.date_trunc("hour", "ck").alias("hour_start"))
            .agg(F.count("*").alias("n"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("avg_value")))


def latest_readings(cells: DataFrame) -> DataFrame:
    """Most recent reading per device and column."""
    r = readings(cells)
    return (r.groupBy("pk", "col")
            .agg(F.max(F.struct("ck", "value", "write_ts")).alias("m"))
            .select("pk", "col", "m.ck", "m.value", "m.write_ts"))


def reading_gaps(cells: DataFrame, min_gap_hours: int = 6) -> DataFrame:
    """Silences longer than ``min_gap_hours`` between consecutive readings.

    Consecutive pairs are found per ``(pk, col, day)``; the pairs that cross
    a day boundary come from a second, much smaller pass over each day's
    first and last reading.  A device with most of the data is thereby split
    into daily window partitions instead of one.
    """
    r = readings(cells).select("pk", "col", "ck", F.to_date("ck").alias("day"))
    w_day = _window(["pk", "col", "day"], "ck")
    within = (r.withColumn("gap_start", F.lag("ck").over(w_day))
              .filter(F.col("gap_start").isNotNull())
              .select("pk", "col", "gap_start", F.col("ck").alias("gap_end")))
    bounds = r.groupBy("pk", "col", "day").agg(F.min("ck").alias("first_ck"),
                                                F.max("ck").alias("last_ck"))
    across = (bounds.withColumn("gap_start", F.lag("last_ck").over(_window(["pk", "col"], "day")))
              .filter(F.col("gap_start").isNotNull())
              .select("pk", "col", "gap_start", F.col("first_ck").alias("gap_end")))
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (within.unionByName(across)
            .filter(micros > min_gap_hours * 3600 * MICROS_PER_SECOND)
            .select("pk", "col", "gap_start", "gap_end",
                    floor_div(micros, 60 * MICROS_PER_SECOND).alias("gap_minutes")))


def _window(partition: Sequence[str], order: str):
    from pyspark.sql import Window
    return Window.partitionBy(*partition).orderBy(order)


GRID_US = 900 * MICROS_PER_SECOND
# Grid instants that one row is turned into at most.
GRID_PIECE = 2_000


def fill_grid(cells: DataFrame, step_us: int = GRID_US, piece: int = GRID_PIECE) -> DataFrame:
    """Each device's readings as a regular series, gaps filled along straight lines.

    A series has a row for every multiple of ``step_us`` from its first reading to
    its last: the reading at that instant (``measured``), or the value between the
    nearest readings before and after, ``gap_s`` whole seconds apart.  Readings
    without a time or value are left out.  The next reading is found per day, and
    long gaps are cut into pieces that many tasks fill.
    Columns: pk, col, ts, value, measured, gap_s.
    """
    series = F.struct("pk", "col").alias("series")  # equal where col is null
    r = (readings(cells).filter("ck is not null and value is not null")
         .select(series, F.unix_micros("ck").alias("t"), "value"))
    day = floor_div(F.col("t"), 86_400 * MICROS_PER_SECOND)
    pairs = running_extremes(r, ["series"], ["t"], day, [("next", F.struct("t", "value"), "min_after")])
    first = F.expr(f"t div {step_us}") + F.when(F.expr(f"t % {step_us}") > 0, 1).otherwise(0)
    # The instant of the next reading is that reading's own.
    last = F.coalesce(F.expr(f"(next.t - 1) div {step_us}"), F.expr(f"t div {step_us}"))
    pieces = (pairs.select("series", "t", "value", "next", first.alias("a"), last.alias("b")).filter("a <= b")
              .withColumn("a", F.explode(F.sequence("a", "b", F.lit(piece).cast("long"))))
              .withColumn("b", F.least("b", F.col("a") + piece - 1))
              .repartition("series", "a"))
    at = F.col("k") * step_us
    measured = at == F.col("t")
    share = (at - F.col("t")) / (F.col("next.t") - F.col("t"))
    between = F.col("value") * (1 - share) + F.col("next.value") * share
    return (pieces.withColumn("k", F.explode(F.sequence("a", "b")))
            .select("series.pk", "series.col", F.timestamp_micros(at).alias("ts"),
                    F.when(measured, F.col("value")).otherwise(between).alias("value"), measured.alias("measured"),
                    F.when(measured, F.lit(0)).otherwise(F.expr(f"(next.t - t) div {MICROS_PER_SECOND}"))
                    .cast("bigint").alias("gap_s")))


def reading_anomalies(cells: DataFrame, min_readings: int = 10,
                      threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population deviations from their mean."""
    r = readings(cells)
    stats = (r.groupBy("pk", "col")
             .agg(F.count("*").alias("n"), F.avg("value").alias("mean"),
                  F.stddev_pop("value").alias("dev"))
             .filter((F.col("n") >= min_readings) & (F.col("dev") > 0)))
    z = (F.col("value") - F.col("mean")) / F.col("dev")
    return (join_nulls_equal(r, stats, ["pk", "col"])
            .filter(F.abs(F.col("value") - F.col("mean")) > threshold * F.col("dev"))
            .select("pk", "col", "ck", "value", z.alias("z")))


def reading_quantiles(cells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of every reading column."""
    r = readings(cells)
    q = F.percentile_approx("value", [0.01, 0.5, 0.99], accuracy)
    return (r.groupBy("col").agg(F.count("*").alias("n"), q.alias("q"))
            .select("col", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p99")))


def late_writes(cells: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Daily count of writes arriving late or ahead of their clustering time."""
    writes = (cells.filter((F.col("kind") == "cell") & F.col("ck").isNotNull())
              .select("pk", "ck", "col", "write_ts", "value").distinct())
    delay = F.col("write_ts") - F.unix_micros("ck")
    return (writes.withColumn("delay", delay)
            .groupBy(F.to_date("ck").alias("day"))
            .agg(F.count("*").alias("n_writes"),
                 F.count(F.when(F.col("delay") > late_minutes * 60 * MICROS_PER_SECOND, 1))
                 .alias("n_late"),
                 F.count(F.when(F.col("delay") < 0, 1)).alias("n_ahead"),
                 F.max("delay").alias("max_delay"))
            .select("day", "n_writes", "n_late", "n_ahead",
                    floor_div(F.col("max_delay"), MICROS_PER_SECOND).alias("max_delay_s")))


def sstable_stats(cells: DataFrame) -> DataFrame:
    """Per-file metadata an operator inspects before compaction."""
    return cells.groupBy("node", "sstable").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("pk").alias("n_partitions"),
        F.count(F.when(F.col("kind") != "cell", 1)).alias("n_tombstones"),
        F.count("ttl").alias("n_expiring"),
        F.min("write_ts").alias("min_write_ts"),
        F.max("write_ts").alias("max_write_ts"),
        F.min("ck").alias("min_ck"),
        F.max("ck").alias("max_ck"))


# ---------------------------------------------------------------------------
# Jobs over an export folder: each takes (spark, data_dir).


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_dump")


def sstable_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact(_cells(spark, data_dir))


def reading_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_grid(_cells(spark, data_dir))


def write_series(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the regular series of all devices as a table, clustered by device."""
    (fill_grid(_cells(spark, data_dir)).repartitionByRange("pk", "col", "ts")
     .write.mode("overwrite").parquet(out_dir))
    return spark.read.parquet(out_dir)


def write_compacted(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Compact the dump and write the result as a parquet table."""
    compact(_cells(spark, data_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def cell_read_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_as_of(_cells(spark, data_dir), READ_AS_OF)


def cells_to_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_rows(_cells(spark, data_dir))


def wide_rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_cells(wide_rows(_cells(spark, data_dir)))


def partition_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_sizes(_cells(spark, data_dir))


def tombstone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tombstone_load(_cells(spark, data_dir))


def replica_repair_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_plan(_cells(spark, data_dir))


def quorum_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quorum_lag(_cells(spark, data_dir))


def cell_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_conflicts(_cells(spark, data_dir))


def ttl_expiry_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return expiry_forecast(_cells(spark, data_dir))


def device_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_rollup(_cells(spark, data_dir))


def latest_reading_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_readings(_cells(spark, data_dir))


def reading_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_gaps(_cells(spark, data_dir))


def reading_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_anomalies(_cells(spark, data_dir))


def reading_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_quantiles(_cells(spark, data_dir))


def late_write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_writes(_cells(spark, data_dir))


def node_sstable_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sstable_stats(_cells(spark, data_dir))
