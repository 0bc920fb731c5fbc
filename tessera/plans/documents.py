"""Jobs over a sharded document store: export, change stream and chunk map.

Pipeline:

1. :func:`load_documents` cleans the export: one valid copy per key, taken
   from the shard that owns the key's chunk (orphan copies of chunk moves are
   kept out), invalid bodies quarantined.
2. :func:`ingest_oplog` validates the change stream: one row per operation,
   redeliveries dropped, malformed operations quarantined.
3. :func:`version_history` replays every key's operations in ``(ts, op_id)``
   order on top of its exported document.  The replay is a per-key fold
   streamed through ``mapInPandas`` (:mod:`tessera.operators.fold`); every other job (current state, state at a time,
   change sets) is a DataFrame query over its output, so the fold runs once.

Jobs over current documents alone need no versions: :func:`current_documents`
replays each key from its last insert, replace or delete on, and reads only
the collections and the time span that the job asks for.
"""

from __future__ import annotations

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import json_columns as J
from tessera.functions import jsondoc
from tessera.functions.timeutil import MICROS_PER_SECOND, floor_div, to_micros, ts_lit
from tessera.operators.fold import Folder, fold_by_key
from tessera.operators.iterate import materialize
from tessera.operators.latest import newest_per_key
from tessera.operators.ordered import busiest_keys, running_extremes
from tessera.operators.topk import top_k
from tessera.sources.tables import read_table

AS_OF = "2026-02-08T00:00:00Z"
DIFF_FROM = "2026-02-05T00:00:00Z"
DIFF_TO = "2026-02-10T00:00:00Z"
TTL_NOW = "2026-02-15T00:00:00Z"
OPS = ("insert", "update", "replace", "delete")
# Operations whose outcome does not depend on the document before them.
RESETS = ("insert", "replace", "delete")
USERS, ORDERS, PRODUCTS, SESSIONS = "shop.users", "shop.orders", "shop.products", "shop.sessions"
HOUR_US = 3_600_000_000
# Ordering value of an exported version: before every operation.
FIRST_ORDER = -(2 ** 62)
OVERSIZED_BYTES = 16_384


# ---------------------------------------------------------------------------
# Chunk routing.

def chunk_starts(chunks: DataFrame) -> DataFrame:
    """Where each chunk's keys begin, with overlapping ranges resolved.

    A well-formed map has disjoint ranges; a damaged one (a lost bound reads
    as unbounded) may overlap.  The bounds of a collection cut its keys into
    numbered pieces, every chunk is listed under the pieces it covers (one, in
    a well-formed map), and a piece goes to the most specific of them: the
    greatest lower bound, then the least upper bound, then the smallest id.
    Columns: coll, start, piece, chunk_id, owner (both null in a gap).
    """
    bounds = (chunks.select("coll", F.explode(F.array("min_key", "max_key")).alias("start"))
              .filter(F.col("start").isNotNull()).distinct()
              .withColumn("piece", F.row_number().over(Window.partitionBy("coll").orderBy("start"))))
    last = bounds.groupBy("coll").agg(F.max("piece").alias("last"))
    lower = bounds.select("coll", F.col("start").alias("min_key"), F.col("piece").alias("lo"))
    upper = bounds.select("coll", F.col("start").alias("max_key"), F.col("piece").alias("hi"))
    ranges = (chunks.join(lower, ["coll", "min_key"], "left").join(upper, ["coll", "max_key"], "left")
              .join(last, "coll", "left")
              .withColumn("lo", F.coalesce("lo", F.lit(0)))
              .withColumn("hi", F.coalesce("hi", F.col("last") + 1, F.lit(1)))
              .filter(F.col("lo") < F.col("hi")))
    best = (ranges.select("coll", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("piece"),
                          F.struct((-F.col("lo")).alias("neg_lo"), "hi", "chunk_id",
                                   F.col("shard").alias("owner")).alias("c"))
            .groupBy("coll", "piece").agg(F.min("c").alias("c")))
    first = chunks.select("coll", F.lit("").alias("start"), F.lit(0).alias("piece")).distinct()
    return (first.unionByName(bounds).join(best, ["coll", "piece"], "left")
            .select("coll", "start", "piece", "c.chunk_id", "c.owner"))


def chunks_of_keys(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """``chunk_id`` and ``owner`` (the owning shard) of every distinct document key.

    Keys and chunk starts are sorted together by (coll, key), spread over all
    tasks by range, and each key takes the last start at or before it; what a
    range needs from earlier ones comes from a table with a row per range.
    The work is one sort of the keys, whatever the number of chunks.
    """
    starts = chunk_starts(chunks).select(
        "coll", F.col("start").alias("doc_key"), F.lit(False).alias("is_doc"),
        F.struct("start", "piece", "chunk_id", "owner").alias("chunk"))
    keys = (docs.select("coll", "doc_key").distinct()
            .withColumn("is_doc", F.lit(True)).withColumn("chunk", F.lit(None)))
    # Stored, as the number of a row's range must not change between its uses.
    points = materialize(starts.unionByName(keys).repartitionByRange("coll", "doc_key")
                         .withColumn("part", F.spark_partition_id()))
    found = running_extremes(points, ["coll"], ["doc_key", "is_doc"], F.col("part"),
                             [("last_start", F.col("chunk"), "max_upto")])
    return found.filter("is_doc").select("coll", "doc_key", "last_start.chunk_id", "last_start.owner")


def route(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Attach ``chunk_id`` and ``owner`` to every document (see :func:`chunks_of_keys`)."""
    return docs.join(chunks_of_keys(docs, chunks), ["coll", "doc_key"], "left")


# ---------------------------------------------------------------------------
# Export loading.

def load_documents(dump: DataFrame, chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, quarantine) of an export.

    Per key the valid copy on the owning shard wins; without one, the newest
    valid copy, ties to the smaller shard name.
    """
    rows = dump.withColumn("valid", J.is_json_object("body"))
    quarantine = (rows.filter(~F.col("valid")).select("coll", "doc_key", "shard", "body")
                  .dropDuplicates())
    # Exact repeats need no separate pass: the per-key minimum below keeps one.
    valid = route(dump, chunks).filter(J.is_json_object("body"))
    owned = F.coalesce(F.col("shard") == F.col("owner"), F.lit(False))
    best = valid.groupBy("coll", "doc_key").agg(F.min(F.struct(
        (~owned).alias("not_owned"),
        (-F.unix_micros("exported_at")).alias("neg_exported"),
        F.col("shard"), F.col("body"), F.col("exported_at"))).alias("b"))
    docs = best.select("coll", "doc_key", F.col("b.shard").alias("shard"),
                       (~F.col("b.not_owned")).alias("owned"), F.col("b.body").alias("body"),
                       F.col("b.exported_at").alias("exported_at"))
    return docs, quarantine


def write_documents(docs: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Write the document table and the quarantined lines."""
    docs.write.mode("overwrite").parquet(f"{out_dir}/documents")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def orphan_documents(dump: DataFrame, chunks: DataFrame) -> DataFrame:
    """Copies held by a shard that does not own their chunk, compared with the owner's."""
    copies = (dump.groupBy("coll", "doc_key", "shard")
              .agg(F.first("body").alias("body")))
    routed = route(copies, chunks)
    orphans = routed.filter(F.col("owner").isNull() | (F.col("shard") != F.col("owner")))
    owner_copy = copies.select("coll", "doc_key", F.col("shard").alias("owner"),
                               F.col("body").alias("owner_body"))
    joined = orphans.join(owner_copy, ["coll", "doc_key", "owner"], "left")
    a, b = J.canonical_json("body"), J.canonical_json("owner_body")
    same = F.when(F.col("owner_body").isNotNull() & a.isNotNull() & b.isNotNull(), a == b)
    return joined.select("coll", "doc_key", "shard", F.col("owner").alias("owner_shard"),
                         F.col("owner_body").isNotNull().alias("owner_has_copy"),
                         same.alias("same_body"))


def size_report(docs: DataFrame) -> DataFrame:
    """Byte-size profile of the exported documents per collection."""
    size = F.octet_length("body").cast("bigint")
    return (docs.withColumn("size", size).groupBy("coll").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        F.min(F.struct((-F.col("size")).alias("neg"), F.col("doc_key"))).alias("m"),
        F.count(F.when(F.col("size") > OVERSIZED_BYTES, 1)).alias("n_over_16k"))
        .select("coll", "n_docs", "total_bytes", "max_bytes", F.col("m.doc_key").alias("max_key"),
                "n_over_16k"))


def field_profile(docs: DataFrame) -> DataFrame:
    """How many documents of each collection carry each field path and type."""
    per_coll = docs.groupBy("coll").agg(F.count("*").alias("coll_docs"))
    typed = docs.select("coll", F.explode(J.field_types("body")).alias("f"))
    counts = (typed.groupBy("coll", F.col("f.path").alias("path"),
                            F.col("f.json_type").alias("json_type"))
              .agg(F.count("*").alias("n_docs")))
    return (counts.join(per_coll, "coll")
            .select("coll", "path", "json_type", "n_docs",
                    (F.col("n_docs") / F.col("coll_docs")).alias("share")))


# ---------------------------------------------------------------------------
# Change stream.

def validate_oplog(oplog: DataFrame, *filtered: str) -> DataFrame:
    """Every distinct operation with ``reason`` (null when valid, 'noop' for no-ops).

    Copies of an operation are equal in every column.  With the columns that later
    filters use named in ``filtered``, Spark drops rows by them before it moves any.
    """
    return validate_oplog_stream(oplog.dropDuplicates(["op_id", *filtered]))


def validate_oplog_stream(oplog: DataFrame) -> DataFrame:
    """:func:`validate_oplog` for a stream: the reason per row, no deduplication."""
    problem = J.oplog_body_problem("op", "body")
    reason = (F.when(F.col("op") == "noop", "noop")
              .when(~F.col("op").isin(*OPS) | F.col("op").isNull(), "unknown_op")
              .when(F.col("coll").isNull(), "missing_coll")
              .when(F.col("doc_key").isNull(), "missing_doc_key")
              .otherwise(problem))
    return oplog.withColumn("reason", reason)


def ingest_oplog(oplog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(operations, quarantine): valid operations once each, and the rejects."""
    checked = validate_oplog(oplog, "coll", "op")
    cols = ["op_id", "ts", "shard", "coll", "doc_key", "op", "body"]
    ops = checked.filter(F.col("reason").isNull()).select(*cols)
    quarantine = checked.filter(F.col("reason").isNotNull() & (F.col("reason") != "noop"))
    return ops, quarantine.select(*cols, "reason")


def op_mix_daily(oplog: DataFrame) -> DataFrame:
    """Daily operation mix per shard and type, with redelivered and invalid counts."""
    checked = validate_oplog(oplog).select("op_id", (F.col("reason").isNotNull()
                                                     & (F.col("reason") != "noop")).alias("bad"))
    rows = oplog.withColumn("day", F.to_date("ts"))
    per = rows.groupBy("shard", "day", "op", "op_id").agg(F.count("*").alias("copies"))
    return (per.join(checked, "op_id").groupBy("shard", "day", "op")
            .agg(F.count("*").alias("n_ops"),
                 (F.sum("copies") - F.count("*")).alias("n_redelivered"),
                 F.count(F.when(F.col("bad"), 1)).alias("n_invalid")))


def hot_documents(ops: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most changed documents of each collection."""
    counts = ops.groupBy("coll", "doc_key").agg(F.count("*").alias("n_ops"),
                                               F.max("ts").alias("last_ts"))
    ranked = top_k(counts, ["coll"], [F.col("n_ops").desc(), F.col("doc_key").asc()], k,
                   salt=F.xxhash64("doc_key"))
    return ranked.select("coll", "rank", "doc_key", "n_ops", "last_ts")


def capped_recent(ops: DataFrame, k: int = 100) -> DataFrame:
    """The newest ``k`` operations of each collection."""
    ranked = top_k(ops, ["coll"], [F.col("ts").desc(), F.col("op_id").desc()], k,
                   salt=F.xxhash64("op_id"))
    return ranked.select("coll", "rank", "op_id", "ts", "doc_key", "op")


def stock_ledger(ops: DataFrame) -> DataFrame:
    """Daily net stock movement per product from ``$inc`` updates."""
    v = J.as_variant("body")
    inc = J.at(v, "$['$inc'].stock")
    rows = (ops.filter((F.col("op") == "update") & (F.col("coll") == PRODUCTS))
            .withColumn("t", J.type_of(inc))
            .filter(J.is_number_type(F.col("t")))
            .withColumn("amount", F.try_variant_get(inc, "$", "double")))
    return (rows.groupBy(F.col("doc_key").alias("sku"), F.to_date("ts").alias("day"))
            .agg(F.sum("amount").cast("bigint").alias("net_change"),
                 F.count("*").alias("n_updates")))


def schema_drift(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """Field paths and types written by operations that no exported document had."""
    known = field_profile(docs).select("coll", "path", "json_type")
    full = (ops.filter(F.col("op").isin("insert", "replace"))
            .select("coll", "op_id", "ts", F.explode(J.field_types("body")).alias("f")))
    sets = (ops.filter(F.col("op") == "update")
            .select("coll", "op_id", "ts", F.explode(J.set_field_types("body")).alias("f")))
    written = full.unionByName(sets).select("coll", "op_id", "ts", F.to_date("ts").alias("day"),
                                            "f.path", "f.json_type")
    new = written.join(known, ["coll", "path", "json_type"], "left_anti")
    return (new.groupBy("coll", "day", "path", "json_type")
            .agg(F.countDistinct("op_id").alias("n_ops"), F.min("ts").alias("first_seen")))


# ---------------------------------------------------------------------------
# Replay.

HISTORY_SCHEMA = ("coll string, doc_key string, op_id bigint, op string, valid_from_us bigint, "
                  "valid_to_us bigint, deleted boolean, body string")


class VersionFolder(Folder):
    """Replays one document, or one segment of a busy one (see :func:`version_history`).

    A segment starts at the exported version or at an insert, replace or
    delete, whose outcome does not depend on earlier operations; later
    updates apply in order.  Each emitted version is held back until the next
    one fixes its ``valid_to``; the segment's last version ends where the
    next emitted version of the key begins.  Skipped operations (updates that
    cannot apply, updates and deletes of absent documents) emit nothing.
    """

    def start(self, key):
        self.coll, self.key = key[0], key[1]
        self.state = None
        self.pending = None
        self.last_op_id = None
        self.next_reset = None
        self.next_insert = None
        return []

    def _emit(self, op_id, op, ts, out):
        if self.pending is not None:
            out.append(self.pending[:5] + (ts,) + self.pending[5:])
        body = None if self.state is None else jsondoc.dumps(self.state)
        self.pending = (self.coll, self.key, op_id, op, ts, self.state is None, body)

    def feed(self, rows):
        out = []
        # Every row of a segment carries the same following resets; the last
        # row's values are the ones not disturbed by copies of the first.
        last_reset, last_insert = rows["next_reset_ts"][-1], rows["next_insert_ts"][-1]
        self.next_reset = None if pd.isna(last_reset) else int(last_reset)
        self.next_insert = None if pd.isna(last_insert) else int(last_insert)
        # The ordering columns are never null, so they arrive as exact int64
        # (a nullable id column would arrive as float64).
        for op_id, ts, op, body, present in zip(rows["ord_id"], rows["ord_ts"], rows["op"],
                                                rows["body"], rows["present_before"]):
            if op != "export":
                # Redelivered copies of an operation arrive next to each other.
                if op_id == self.last_op_id:
                    continue
                self.last_op_id = op_id
            if op == "export":
                self.state = jsondoc.parse_object(body)
                self._emit(None, "export", None, out)
                continue
            if op in ("insert", "replace"):
                self.state = jsondoc.parse_object(body)
            elif op == "delete":
                # Only a segment that starts with the delete needs to be told.
                if self.state is None and not present:
                    continue
                self.state = None
            elif op == "update":
                if self.state is None:
                    continue
                new = jsondoc.apply_update(self.state, jsondoc.parse_object(body))
                if new is None:
                    continue
                self.state = new
            else:
                continue
            self._emit(int(op_id), op, int(ts), out)
        return out

    def end(self):
        if self.pending is None:
            return []
        deleted = self.pending[5]
        valid_to = self.next_insert if deleted else self.next_reset
        return [self.pending[:5] + (valid_to,) + self.pending[5:]]


def _replay_rows(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """Exported documents and operations as one table, ordered by (ord_ts, ord_id).

    Rows without a collection or key belong to no document and are left out.
    """
    base = docs.select("coll", "doc_key", F.lit(None).cast("bigint").alias("op_id"),
                       F.lit(None).cast("bigint").alias("ts_us"), F.lit("export").alias("op"),
                       "body")
    changes = ops.select("coll", "doc_key", "op_id", F.unix_micros("ts").alias("ts_us"), "op",
                         "body")
    return (base.unionByName(changes).filter("coll is not null and doc_key is not null")
            .withColumn("ord_ts", F.coalesce("ts_us", F.lit(FIRST_ORDER)))
            .withColumn("ord_id", F.coalesce("op_id", F.lit(-1))))


def version_history(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """Every version of every document with its validity interval.

    ``ops`` are valid operations; redelivered copies may be included, as
    copies share ``(ts, op_id)`` and the replay applies each op_id once.
    Columns: coll, doc_key, op_id, op, valid_from, valid_to, deleted, body.

    Most documents are replayed whole.  The operations of the busiest ones are
    cut into segments at inserts, replaces and deletes, and the segments are
    replayed independently, so a document that receives a large share of all
    operations is spread over many tasks.  What a segment needs from the rest
    of its key (whether the document existed before a delete, where the next
    version begins) comes from running extremes over hour buckets
    (:mod:`tessera.operators.ordered`).
    """
    rows = _replay_rows(docs, ops)
    keys, o = ["coll", "doc_key"], F.struct("ord_ts", "ord_id")
    # Known by their hashes before the plan is made, so that rows are told apart where
    # they are read.  A document that shares one is cut as well, which does no harm.
    hashed = F.xxhash64(*keys)
    busy = hashed.isin([r["key"] for r in busiest_keys(ops.select(hashed.alias("key")), ["key"]).collect()])
    is_insert = F.col("op").isin("insert", "replace")
    is_reset = is_insert | (F.col("op") == "delete")
    cut = running_extremes(
        rows.filter(busy), keys, ["ord_ts", "ord_id"],
        F.floor(F.col("ord_ts") / HOUR_US).cast("bigint"),
        [("seg", F.when(is_reset, o), "max_upto"),
         ("next_reset", F.when(is_reset, o), "min_after"),
         ("next_insert", F.when(is_insert, o), "min_after"),
         ("last_insert", F.when(is_insert, o), "max_before"),
         ("last_delete", F.when(F.col("op") == "delete", o), "max_before"),
         ("exported", F.when(F.col("op") == "export", o), "max_before")])
    present_before = (
        F.when(F.col("last_insert").isNull() & F.col("last_delete").isNull(),
               F.col("exported").isNotNull())
        .when(F.col("last_delete").isNull(), F.lit(True))
        .when(F.col("last_insert").isNull(), F.lit(False))
        .otherwise(F.col("last_insert") > F.col("last_delete")))
    segments = cut.select(
        *keys, "ord_ts", "ord_id", "op", "body",
        F.coalesce(F.col("seg.ord_ts"), F.lit(FIRST_ORDER)).alias("seg_ts"),
        F.coalesce(F.col("seg.ord_id"), F.lit(-2)).alias("seg_id"),
        F.col("next_reset.ord_ts").alias("next_reset_ts"),
        F.col("next_insert.ord_ts").alias("next_insert_ts"),
        present_before.alias("present_before"))
    whole = rows.filter(~busy).select(
        *keys, "ord_ts", "ord_id", "op", "body", F.lit(FIRST_ORDER).alias("seg_ts"), F.lit(-2).alias("seg_id"),
        F.lit(False).alias("present_before"))
    folded = fold_by_key(segments.unionByName(whole, allowMissingColumns=True), [*keys, "seg_ts", "seg_id"],
                         ["ord_ts", "ord_id"], VersionFolder, HISTORY_SCHEMA)
    return folded.select("coll", "doc_key", "op_id", "op",
                         F.timestamp_micros("valid_from_us").alias("valid_from"),
                         F.timestamp_micros("valid_to_us").alias("valid_to"),
                         "deleted", "body")


CURRENT_SCHEMA = ("coll string, doc_key string, body string, last_op_id bigint, updated_us bigint, "
                  "settled boolean")


class CurrentFolder(Folder):
    """Replays a document from its last insert, replace or delete on; emits its final state.

    Rows before that one may be left out; ``follows`` then tells that there may have been some.
    An operation that leaves the document equal is not its last change.  For the
    first operation this depends on what came before: the result is then not settled.
    """

    def start(self, key):
        self.key = key
        self.state = None
        self.last_op_id = self.updated = self.seen = None
        self.settled = True
        self.begun = False
        return []

    def feed(self, rows):
        # What came before the last insert, replace or delete left no trace.
        begin = max((i for i, op in enumerate(rows["op"]) if op in RESETS), default=0)
        self.begun = self.begun or begin > 0
        for op_id, ts, op, body, follows in zip(*(rows[c][begin:] for c in (
                "ord_id", "ord_ts", "op", "body", "follows"))):
            follows, self.begun = follows or self.begun, True
            if op == "export":
                self.state = jsondoc.parse_object(body)
                continue
            if op == "update":
                # Redelivered copies of an operation arrive next to each other.
                if self.state is None or op_id == self.seen:
                    continue
                self.seen = op_id
                new = jsondoc.apply_update(self.state, jsondoc.parse_object(body))
                if new is None or jsondoc.equal(new, self.state):
                    continue
                self.state, self.settled = new, True
            else:
                self.state = None if op == "delete" else jsondoc.parse_object(body)
                self.settled = not follows
            self.last_op_id, self.updated = int(op_id), int(ts)
        return []

    def end(self):
        if self.state is None:
            return []
        return [(*self.key, jsondoc.dumps(self.state), self.last_op_id, self.updated, self.settled)]


def _replayed(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """Final states by :class:`CurrentFolder`.

    Of a document with very many operations, only those from its last reset on are
    moved to the task that replays it.
    """
    rows = _replay_rows(docs, ops)
    keys, o = ["coll", "doc_key"], F.struct("ord_ts", "ord_id")
    busy = busiest_keys(rows.filter("op <> 'export'"), keys,
                        F.max(F.when(F.col("op").isin(*RESETS), o)).alias("last_reset"))
    tail = (rows.join(F.broadcast(busy), keys, "left").filter(F.col("last_reset").isNull() | (o >= F.col("last_reset")))
            .select(*keys, "ord_ts", "ord_id", "op", "body", F.col("last_reset").isNotNull().alias("follows")))
    return fold_by_key(tail, keys, ["ord_ts", "ord_id"], CurrentFolder, CURRENT_SCHEMA)


def current_documents(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """Documents present after all of ``ops``: (coll, doc_key, body).

    Equals :func:`state_at` over the whole history, without building it: the
    replay starts at a key's last insert, replace or delete, and only final
    bodies are written out.
    """
    return _replayed(docs, ops).select("coll", "doc_key", "body")


def last_changes(history: DataFrame) -> DataFrame:
    """(coll, doc_key, last_op_id, updated_us) of each key's last version unlike the one before.

    Both are null for keys that are as they were exported.
    """
    h = history.select("coll", "doc_key", "op_id", F.unix_micros("valid_from").alias("ts_us"),
                       F.sha2(J.canonical_json("body"), 256).alias("content"))
    h = h.withColumns({"ord_ts": F.coalesce("ts_us", F.lit(FIRST_ORDER)), "ord_id": F.coalesce("op_id", F.lit(-1))})
    seen = running_extremes(h, ["coll", "doc_key"], ["ord_ts", "ord_id"],
                            F.floor(F.col("ord_ts") / HOUR_US).cast("bigint"),
                            [("last", F.struct("ord_ts", "ord_id", "content"), "max_before")])
    changed = seen.filter(F.col("last").isNull() | ~F.col("content").eqNullSafe(F.col("last.content")))
    return (newest_per_key(changed, ["coll", "doc_key"], ["ord_ts", "ord_id"], ["op_id", "ts_us"])
            .toDF("coll", "doc_key", "last_op_id", "updated_us"))


def merged_documents(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """:func:`current_documents` with ``last_op_id`` and ``updated_at`` of the last real change.

    Operations that left the document equal don't count.  Where the last insert or
    replace may have written what was there already, the key's versions are compared.
    """
    replayed = materialize(_replayed(docs, ops))
    keys = ["coll", "doc_key"]
    open_keys = replayed.filter("not settled").select(*keys)
    changes = last_changes(version_history(docs.join(open_keys, keys, "left_semi"),
                                           ops.join(open_keys, keys, "left_semi")))
    settled = replayed.filter("settled").drop("settled")
    compared = replayed.filter("not settled").select(*keys, "body").join(changes, keys)
    return (settled.unionByName(compared)
            .select(*keys, "body", "last_op_id", F.timestamp_micros("updated_us").alias("updated_at")))


def _version_order() -> list[Column]:
    return [F.coalesce(F.unix_micros("valid_from"), F.lit(-(2 ** 62))),
            F.coalesce(F.col("op_id"), F.lit(-1))]


def state_at(history: DataFrame, as_of: str | None = None) -> DataFrame:
    """Documents present at ``as_of`` (after all): (coll, doc_key, body)."""
    h = history
    if as_of is not None:
        h = h.filter(F.col("valid_from").isNull() | (F.col("valid_from") <= ts_lit(as_of)))
    last = newest_per_key(h, ["coll", "doc_key"], _version_order(),
                          ["deleted", "body"])
    return last.filter(~F.col("deleted")).select("coll", "doc_key", "body")


def change_diff(history: DataFrame, t1: str, t2: str) -> DataFrame:
    """Documents inserted, updated or deleted between two times."""
    before = state_at(history, t1).select("coll", "doc_key", F.col("body").alias("body_before"))
    after = state_at(history, t2).select("coll", "doc_key", F.col("body").alias("body_after"))
    j = before.join(after, ["coll", "doc_key"], "full")
    one_side = (j.filter(F.col("body_before").isNull() | F.col("body_after").isNull())
                .withColumn("change", F.when(F.col("body_before").isNull(), "inserted")
                            .otherwise("deleted")))
    # Equal text is equal JSON; only differing texts are compared as values,
    # so the Python comparison runs on changed documents alone.
    both = j.filter(F.col("body_before").isNotNull() & F.col("body_after").isNotNull()
                    & (F.col("body_before") != F.col("body_after")))
    updated = (both.filter(J.canonical_json("body_before") != J.canonical_json("body_after"))
               .withColumn("change", F.lit("updated")))
    return (one_side.unionByName(updated)
            .select("coll", "doc_key", "change", "body_before", "body_after"))


def apply_new_operations(spark: SparkSession, base_docs: DataFrame, ops: DataFrame,
                         state_dir: str) -> DataFrame:
    """Merge operations not yet applied into the stored document table.

    The state folder holds tables of current documents and of applied
    ``op_id``s.  A run applies only operations missing from the applied set:
    the keys they touch are replayed from their exported document through all
    of their operations (late ones land in order), and only their rows are
    written.  A run that stops before its last write is simply repeated by
    the next one.  Returns the document table.
    """
    from tessera.streaming.tables import UpsertTable
    docs_table = UpsertTable(spark, f"{state_dir}/documents", ["coll", "doc_key"])
    applied_table = UpsertTable(spark, f"{state_dir}/applied", ["op_id"])
    applied = applied_table.latest()
    version = len(applied_table.folders())
    fresh = ops if applied is None else ops.join(applied, "op_id", "left_anti")
    touched = fresh.select("coll", "doc_key").distinct()
    if applied is None:
        touched = touched.unionByName(base_docs.select("coll", "doc_key")).distinct()
    touched = materialize(touched)
    key_ops = ops.join(touched, ["coll", "doc_key"], "left_semi")
    key_docs = base_docs.join(touched, ["coll", "doc_key"], "left_semi")
    rebuilt = materialize(merged_documents(key_docs, key_ops))
    gone = touched.join(rebuilt, ["coll", "doc_key"], "left_anti")
    docs_table.upsert(rebuilt, version, deleted=gone)
    applied_table.upsert(fresh.select("op_id").distinct(), version)
    return docs_table.latest()


def collection_growth(history: DataFrame) -> DataFrame:
    """Documents created and deleted per collection and day, with the count after.

    A version creates a document when it is present and the key's previous
    version is a deletion or does not exist; every deletion version removes
    one.  Whether the previous version was a deletion comes from running
    extremes per (key, hour), so a busy document needs no single window.
    One row per collection and day with a creation or deletion.  Columns:
    coll, day, n_created, n_deleted, n_docs (documents at the end of the day,
    counting the export).
    """
    h = history.withColumn("ord_ts", F.coalesce(F.unix_micros("valid_from"), F.lit(FIRST_ORDER)))
    h = h.withColumn("ord_id", F.coalesce("op_id", F.lit(-1)))
    o = F.struct("ord_ts", "ord_id")
    marked = running_extremes(
        h, ["coll", "doc_key"], ["ord_ts", "ord_id"],
        F.floor(F.col("ord_ts") / HOUR_US).cast("bigint"),
        [("last_gone", F.when(F.col("deleted"), o), "max_before"),
         ("last_here", F.when(~F.col("deleted"), o), "max_before")])
    created = (~F.col("deleted") & (
        (F.col("last_gone").isNull() & F.col("last_here").isNull())
        | (F.col("last_gone") > F.col("last_here"))
        | (F.col("last_here").isNull() & F.col("last_gone").isNotNull())))
    events = marked.select(
        "coll", F.to_date("valid_from").alias("day"),
        F.when(created, 1).otherwise(0).alias("c"), F.when(F.col("deleted"), 1).otherwise(0).alias("d"))
    base = events.filter(F.col("day").isNull()).groupBy("coll").agg(F.sum("c").alias("exported"))
    daily = (events.filter(F.col("day").isNotNull()).groupBy("coll", "day")
             .agg(F.sum("c").cast("bigint").alias("n_created"),
                  F.sum("d").cast("bigint").alias("n_deleted")))
    running = Window.partitionBy("coll").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.join(base, "coll", "left")
            .withColumn("n_docs", (F.coalesce("exported", F.lit(0))
                                   + F.sum(F.col("n_created") - F.col("n_deleted")).over(running))
                        .cast("bigint"))
            .filter((F.col("n_created") > 0) | (F.col("n_deleted") > 0))
            .select("coll", "day", "n_created", "n_deleted", "n_docs"))


# ---------------------------------------------------------------------------
# Queries over current documents.

def assign_chunks(current: DataFrame, chunks: DataFrame) -> DataFrame:
    return (chunks_of_keys(current, chunks)
            .select("coll", "doc_key", "chunk_id", F.col("owner").alias("shard")))


def chunk_balance(assigned: DataFrame, chunks: DataFrame) -> DataFrame:
    """Documents per chunk, share of the collection, and jumbo flags."""
    per_chunk = assigned.groupBy("chunk_id").agg(F.count("*").alias("n"))
    c = (chunks.join(per_chunk, "chunk_id", "left")
         .withColumn("n_docs", F.coalesce("n", F.lit(0)).cast("bigint")))
    coll_stats = c.groupBy("coll").agg(F.sum("n_docs").alias("coll_docs"),
                                       F.avg("n_docs").alias("mean_docs"))
    return (c.join(coll_stats, "coll").select(
        "chunk_id", "coll", "shard", "n_docs",
        F.when(F.col("coll_docs") > 0, F.col("n_docs") / F.col("coll_docs"))
        .otherwise(F.lit(0.0)).alias("share"),
        (F.col("n_docs") > 2 * F.col("mean_docs")).alias("jumbo")))


def split_points(assigned: DataFrame, parts: int = 4) -> DataFrame:
    """Keys cutting each chunk's documents into ``parts`` near-equal parts.

    Exact ranks without one task per chunk: documents are range-partitioned
    by (chunk, key), so a large chunk spans many partitions; each partition's
    rows get consecutive positions, and a small table of per-partition counts
    turns positions into ranks within the chunk.
    """
    ordered = (assigned.select("chunk_id", "doc_key")
               .repartitionByRange("chunk_id", "doc_key")
               .sortWithinPartitions("chunk_id", "doc_key")
               .withColumn("pos", F.monotonically_increasing_id())
               .withColumn("pid", F.spark_partition_id()))
    ordered = materialize(ordered)
    blocks = (ordered.groupBy("chunk_id", "pid")
              .agg(F.count("*").alias("cnt"), F.min("pos").alias("first_pos")))
    w = Window.partitionBy("chunk_id").orderBy("pid")
    blocks = (blocks.withColumn("before", F.coalesce(
        F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("n", F.sum("cnt").over(Window.partitionBy("chunk_id"))))
    ranked = (ordered.join(blocks, ["chunk_id", "pid"])
              .withColumn("rank", F.col("before") + F.col("pos") - F.col("first_pos") + 1)
              .filter(F.col("n") >= parts))
    ks = F.array(*[F.lit(k) for k in range(1, parts)])
    return (ranked.withColumn("k", F.explode(ks))
            .filter(F.col("rank") == F.ceil(F.col("k") * F.col("n") / parts))
            .select("chunk_id", F.col("k").cast("int").alias("k"),
                    F.col("doc_key").alias("split_key")))


def _coll(current: DataFrame, coll: str) -> DataFrame:
    return (current.filter(F.col("coll") == coll)
            .select("doc_key", J.as_variant("body").alias("v")))


def flatten_users(current: DataFrame) -> DataFrame:
    """Typed flat table of user documents; unusable values become null."""
    u = _coll(current, USERS)
    age_text = J.trim_space(J.string_at(F.col("v"), "$.age"))
    age_from_text = F.when(age_text.rlike(r"^[+-]?[0-9]+$"), age_text.try_cast("bigint"))
    tags = J.array_at(F.col("v"), "$.tags")
    return u.select(
        F.col("doc_key").alias("user_key"),
        F.lower(J.trim_space(J.string_at(F.col("v"), "$.email"))).alias("email"),
        J.trim_space(J.string_at(F.col("v"), "$.name")).alias("name"),
        F.coalesce(J.integer_at(F.col("v"), "$.age"), age_from_text).alias("age"),
        J.string_at(F.col("v"), "$.address.city").alias("city"),
        J.string_at(F.col("v"), "$.address.zip").alias("zip"),
        J.integer_at(F.col("v"), "$.visits").alias("visits"),
        F.when(tags.isNotNull(), F.size(tags)).cast("int").alias("n_tags"),
        J.timestamp_of_date(F.col("v"), "$.created").alias("created"))


def user_tags(current: DataFrame) -> DataFrame:
    """Distinct string tags per user: (user_key, tag)."""
    u = _coll(current, USERS)
    tags = J.array_at(F.col("v"), "$.tags")
    el = F.explode(tags).alias("t")
    return (u.select(F.col("doc_key").alias("user_key"), el)
            .filter(J.type_of(F.col("t")) == "STRING")
            .select("user_key", F.try_variant_get("t", "$", "string").alias("tag"))
            .distinct())


def tag_counts(current: DataFrame) -> DataFrame:
    return user_tags(current).groupBy("tag").agg(F.count("*").alias("n_users"))


def users_by_city(current: DataFrame) -> DataFrame:
    """Users per city: count, mean age and most common tag."""
    flat = flatten_users(current).select("user_key", "city", "age")
    stats = flat.groupBy("city").agg(F.count("*").alias("n_users"), F.avg("age").alias("avg_age"))
    tag_n = (user_tags(current).join(flat.select("user_key", "city"), "user_key")
             .groupBy("city", "tag").agg(F.count("*").alias("n")))
    top = (tag_n.groupBy("city")
           .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("tag"))).alias("t"))
           .select("city", F.col("t.tag").alias("top_tag")))
    return (stats.join(top, stats["city"].eqNullSafe(top["city"]), "left")
            .select(stats["city"], "n_users", "avg_age", "top_tag"))


def email_index(current: DataFrame) -> DataFrame:
    """Normalized e-mail -> users holding it; more than one breaks uniqueness."""
    flat = flatten_users(current).filter(F.col("email").isNotNull() & (F.col("email") != ""))
    return (flat.groupBy("email")
            .agg(F.array_sort(F.collect_set("user_key")).alias("user_keys"))
            .withColumn("n_users", F.size("user_keys").cast("int"))
            .withColumn("violation", F.col("n_users") > 1))


def price_at(v: Column, path: str) -> Column:
    """A price given as a JSON number, decimal text or ``{"$numberDecimal": text}``, else null."""
    text = F.coalesce(J.string_at(v, path), J.string_at(v, path + "['$numberDecimal']"))
    from_text = F.when(text.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"),
                       F.trim(text).try_cast("double"))
    return F.when(J.is_number_type(J.type_of(J.at(v, path))), J.number_at(v, path)).otherwise(from_text)


def placed_items(current: DataFrame) -> DataFrame:
    """One row per line item of every current order, with the time of the order."""
    o = _coll(current, ORDERS)
    items = J.array_at(F.col("v"), "$.items")
    rows = o.select("doc_key", F.col("v"), F.posexplode(items).alias("pos", "it"))
    it = F.col("it")
    return rows.select(
        F.col("doc_key").alias("order_key"), F.col("pos").cast("int").alias("pos"),
        J.string_at(F.col("v"), "$.user['$oid']").alias("user_key"),
        J.string_at(it, "$.sku").alias("sku"),
        J.integer_at(it, "$.qty").alias("qty"),
        price_at(it, "$.price").alias("price"),
        J.string_at(F.col("v"), "$.status").alias("status"),
        J.timestamp_of_date(F.col("v"), "$.ts").alias("order_ts"))


def order_items(current: DataFrame) -> DataFrame:
    """One row per line item of every current order."""
    return placed_items(current).drop("order_ts")


def revenue_by_sku(current: DataFrame) -> DataFrame:
    """Units and revenue per product over orders that are not cancelled."""
    items = order_items(current).filter(
        F.col("sku").isNotNull()
        & (F.col("status").isNull() | (F.col("status") != "cancelled")))
    agg = items.groupBy("sku").agg(
        F.sum(F.coalesce("qty", F.lit(0))).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("qty") * F.col("price")), F.lit(0.0)).alias("revenue"),
        F.countDistinct("order_key").alias("n_orders"))
    titles = _coll(current, PRODUCTS).select(F.col("doc_key").alias("sku"),
                                             J.string_at(F.col("v"), "$.title").alias("title"))
    return (agg.join(titles, "sku", "left")
            .select("sku", "title", "units", "revenue", "n_orders"))


def user_orders(current: DataFrame) -> DataFrame:
    """Each user with the sorted array of their orders embedded."""
    users = _coll(current, USERS).select(F.col("doc_key").alias("user_key"),
                                         J.string_at(F.col("v"), "$.email").alias("email"))
    o = _coll(current, ORDERS)
    items = J.at(F.col("v"), "$.items")
    n_items = F.when(J.type_of(items).startswith("ARRAY"),
                     F.size(F.try_variant_get(items, "$", "array<variant>"))).otherwise(F.lit(0))
    orders = o.select(
        J.string_at(F.col("v"), "$.user['$oid']").alias("user_key"),
        F.struct(F.col("doc_key").alias("order_key"),
                 J.string_at(F.col("v"), "$.status").alias("status"),
                 n_items.cast("int").alias("n_items"),
                 J.timestamp_of_date(F.col("v"), "$.ts").alias("ts")).alias("o"))
    nested = (orders.filter(F.col("user_key").isNotNull()).groupBy("user_key")
              .agg(F.array_sort(F.collect_list("o")).alias("orders")))
    empty = F.array().cast(
        "array<struct<order_key:string,status:string,n_items:int,ts:timestamp>>")
    return (users.join(nested, "user_key", "left")
            .select("user_key", "email", F.coalesce("orders", empty).alias("orders"))
            .withColumn("n_orders", F.size("orders").cast("int")))


def text_index(current: DataFrame) -> DataFrame:
    """Inverted index of words in product titles and descriptions."""
    p = _coll(current, PRODUCTS)
    token_re = r"[\p{L}\p{Nd}]+"

    def tokens(path, in_title):
        text = J.string_at(F.col("v"), path)
        return p.select("doc_key", F.explode(F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(token_re), 0)).alias("t"),
            F.lit(in_title).alias("in_title"))

    words = tokens("$.title", True).unionByName(tokens("$.description", False))
    return (words.groupBy(F.lower("t").alias("token"), "doc_key")
            .agg(F.count("*").cast("int").alias("tf"), F.max("in_title").alias("in_title")))


def expired_sessions(state: DataFrame, now: str = TTL_NOW) -> DataFrame:
    """Sessions whose ``expireAt`` lies at or before ``now``."""
    s = _coll(state, SESSIONS)
    exp = J.timestamp_of_date(F.col("v"), "$.expireAt")
    now_us = to_micros(now)
    return (s.select("doc_key", J.string_at(F.col("v"), "$.user['$oid']").alias("user_key"),
                     exp.alias("expire_at"))
            .filter(F.col("expire_at") <= ts_lit(now))
            .withColumn("overdue_s", floor_div(F.lit(now_us) - F.unix_micros("expire_at"),
                                               MICROS_PER_SECOND)))


def sweep_expired(state: DataFrame, now: str = TTL_NOW) -> DataFrame:
    """The document table with expired sessions removed."""
    gone = expired_sessions(state, now).select(F.lit(SESSIONS).alias("coll"), "doc_key")
    return state.join(gone, ["coll", "doc_key"], "left_anti")


def write_email_index(current: DataFrame, out_dir: str) -> DataFrame:
    """Build the e-mail index and write it, clustered by address, as a table."""
    email_index(current).repartitionByRange("email").write.mode("overwrite").parquet(out_dir)
    return current.sparkSession.read.parquet(out_dir)


def write_swept_documents(state: DataFrame, out_dir: str, now: str = TTL_NOW) -> DataFrame:
    """Write the document table without the sessions expired at ``now``."""
    sweep_expired(state, now).write.mode("overwrite").parquet(out_dir)
    return state.sparkSession.read.parquet(out_dir)


def dangling_references(current: DataFrame) -> DataFrame:
    """References from orders and sessions to users or products that do not exist."""
    v = J.as_variant("body")
    docs = current.select("coll", "doc_key", v.alias("v"))
    refs_user = (docs.filter(F.col("coll").isin(ORDERS, SESSIONS))
                 .select("coll", "doc_key", F.lit("user").alias("ref_path"),
                         J.string_at(F.col("v"), "$.user['$oid']").alias("ref_key"),
                         F.lit(USERS).alias("target")))
    items = (docs.filter(F.col("coll") == ORDERS)
             .select("coll", "doc_key", F.explode(J.array_at(F.col("v"), "$.items")).alias("e"))
             .select("coll", "doc_key", F.lit("items[].sku").alias("ref_path"),
                     J.string_at(F.col("e"), "$.sku").alias("ref_key"),
                     F.lit(PRODUCTS).alias("target")))
    cart = (docs.filter(F.col("coll") == SESSIONS)
            .select("coll", "doc_key", F.explode(J.array_at(F.col("v"), "$.cart")).alias("e"))
            .select("coll", "doc_key", F.lit("cart[]").alias("ref_path"),
                    F.when(J.type_of(F.col("e")) == "STRING",
                           F.try_variant_get("e", "$", "string")).alias("ref_key"),
                    F.lit(PRODUCTS).alias("target")))
    refs = refs_user.unionByName(items).unionByName(cart).filter(F.col("ref_key").isNotNull())
    targets = current.select(F.col("coll").alias("target"), F.col("doc_key").alias("ref_key"))
    return (refs.join(targets, ["target", "ref_key"], "left_anti")
            .select("coll", "doc_key", "ref_path", "ref_key").distinct())


# Candidate shard-key fields per collection, with their JSON paths.
SHARD_KEY_CANDIDATES = [
    (USERS, "email", "$.email"),
    (USERS, "address.city", "$.address.city"),
    (USERS, "age", "$.age"),
    (ORDERS, "user", "$.user"),
    (ORDERS, "status", "$.status"),
    (ORDERS, "ts", "$.ts"),
]


def shard_key_candidates(current: DataFrame) -> DataFrame:
    """Cardinality and most-common-value share of candidate shard keys."""
    v = J.as_variant("body")
    docs = current.select("coll", v.alias("v"))
    parts = []
    for coll, field, path in SHARD_KEY_CANDIDATES:
        x = J.at(F.col("v"), path)
        inner = F.coalesce(J.at(x, "$['$oid']"), J.at(x, "$['$date']"))
        wrapped = J.type_of(x).isin("OBJECT<`$oid`: STRING>", "OBJECT<`$date`: STRING>")
        value = F.when(wrapped, inner).otherwise(x)
        parts.append(docs.filter(F.col("coll") == coll).select(
            F.lit(coll).alias("coll"), F.lit(field).alias("field"),
            F.when(J.type_of(value) != "VOID", F.to_json(value)).alias("value")))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.filter(F.col("value").isNotNull())
    per_value = values.groupBy("coll", "field", "value").agg(F.count("*").alias("n"))
    stats = per_value.groupBy("coll", "field").agg(
        F.sum("n").alias("n_with"), F.count("*").cast("double").alias("distinct_est"),
        F.max("n").alias("top_n"))
    fields = values.sparkSession.createDataFrame(
        [(c, f) for c, f, _ in SHARD_KEY_CANDIDATES], "coll string, field string")
    return (fields.join(stats, ["coll", "field"], "left")
            .select("coll", "field", F.coalesce("n_with", F.lit(0)).cast("bigint").alias("n_with"),
                    F.coalesce("distinct_est", F.lit(0.0)).alias("distinct_est"),
                    F.when(F.col("n_with") > 0, F.col("top_n") / F.col("n_with"))
                    .otherwise(F.lit(0.0)).alias("top_share")))


# ---------------------------------------------------------------------------
# Jobs over an export folder: each takes (spark, data_dir).

class Sources:
    """The export's tables, cut to some collections and to operations up to a time."""

    def __init__(self, spark: SparkSession, data_dir: str, *colls: str, until: str | None = None):
        def read(table):
            rows = read_table(spark, data_dir, table)
            return rows.filter(F.col("coll").isin(*colls)) if colls else rows

        self.dump, self.chunks, self.oplog = read("doc_dump"), read("shard_chunks"), read("oplog")
        if until is not None:
            self.oplog = self.oplog.filter(F.col("ts") <= ts_lit(until))

    def docs(self) -> DataFrame:
        return load_documents(self.dump, self.chunks)[0]

    def ops(self) -> DataFrame:
        return ingest_oplog(self.oplog)[0]

    def valid_rows(self) -> DataFrame:
        """Valid oplog rows, redelivered copies included (the replay skips them)."""
        return (validate_oplog_stream(self.oplog).filter(F.col("reason").isNull())
                .select("op_id", "ts", "shard", "coll", "doc_key", "op", "body"))

    def history(self) -> DataFrame:
        return version_history(self.docs(), self.valid_rows())

    def current(self) -> DataFrame:
        return current_documents(self.docs(), self.valid_rows())


def doc_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).docs()


def oplog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).ops()


def oplog_apply_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return merged_documents(s.docs(), s.valid_rows())


def doc_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir, until=AS_OF).current().select("coll", "doc_key", "body")


def doc_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).history()


def doc_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    history = materialize(Sources(spark, data_dir, until=DIFF_TO).history())
    return change_diff(history, DIFF_FROM, DIFF_TO)


def orphan_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return orphan_documents(s.dump, s.chunks)


def doc_shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return assign_chunks(s.current(), s.chunks)


def chunk_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return chunk_balance(assign_chunks(s.current(), s.chunks), s.chunks)


def chunk_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return split_points(assign_chunks(s.current(), s.chunks))


def hot_documents_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_documents(Sources(spark, data_dir).ops())


def oplog_op_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return op_mix_daily(Sources(spark, data_dir).oplog)


def shard_key_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_key_candidates(materialize(Sources(spark, data_dir, USERS, ORDERS).current()))


def doc_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return size_report(Sources(spark, data_dir).docs())


def tag_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_counts(Sources(spark, data_dir, USERS).current())


def capped_recent_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return capped_recent(Sources(spark, data_dir).ops())


def stock_ledger_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_ledger(Sources(spark, data_dir).ops())


def doc_reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangling_references(materialize(Sources(spark, data_dir).current()))


def doc_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_profile(Sources(spark, data_dir).docs())


def doc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return schema_drift(s.docs(), s.ops())


def order_items_unwind(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_items(Sources(spark, data_dir, ORDERS).current())


def order_revenue_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_sku(materialize(Sources(spark, data_dir, ORDERS, PRODUCTS).current()))


def user_orders_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_orders(materialize(Sources(spark, data_dir, USERS, ORDERS).current()))


def doc_flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_users(Sources(spark, data_dir, USERS).current())


def doc_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_index(materialize(Sources(spark, data_dir, PRODUCTS).current()))


def email_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_index(Sources(spark, data_dir, USERS).current())


def users_by_city_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_by_city(materialize(Sources(spark, data_dir, USERS).current()))


def session_ttl_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    return expired_sessions(Sources(spark, data_dir, SESSIONS, until=TTL_NOW).current())


def doc_collection_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return collection_growth(Sources(spark, data_dir).history())
