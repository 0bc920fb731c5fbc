"""Orders by status, kept up to date from the change stream.

An operation that arrives late can change what later ones did.  So each order
keeps, as state, its last insert, replace or delete and the updates after it; older
operations can't matter any more.  When its document changes, an order takes back
what it had said and says something new; the view adds up these differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tessera.functions import json_columns as J
from tessera.functions import jsondoc
from tessera.operators.joins import join_nulls_equal
from tessera.plans.documents import FIRST_ORDER, ORDERS, Sources, order_items, validate_oplog_stream
from tessera.session import DEFAULT_CONF, scratch_path
from tessera.streaming.jobs import file_stream
from tessera.streaming.tables import SnapshotTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
MEASURES = ("n_orders", "n_items", "amount")


def status_view(orders: DataFrame) -> DataFrame:
    """Orders, their items and the items' value by status, from (coll, doc_key, body)."""
    status = J.string_at(J.as_variant(F.col("body")), "$.status").alias("status")
    counts = orders.filter(F.col("coll") == ORDERS).groupBy(status).agg(F.count("*").alias("n_orders"))
    items = order_items(orders).groupBy("status").agg(
        F.count("*").alias("n_items"), F.sum(F.col("qty") * F.col("price")).alias("amount"))
    return (join_nulls_equal(counts, items, ["status"], "left")
            .select("status", "n_orders", F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.coalesce("amount", F.lit(0.0)).alias("amount")))


class OrderState(StatefulProcessor):
    """Turns an order's operations into the document to take back (-1) and the new one (1)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # The operation from which the document is replayed, and the document as last told.
        self.begin = handle.getValueState("begin", "ts long, op_id long, body string, told string")
        self.updates = handle.getListState("updates", "ts long, op_id long, body string")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        body = initialState["body"].iloc[0]
        self.begin.update((FIRST_ORDER, -1, body, body))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        ts, op_id, start, told = self.begin.get() if self.begin.exists() else (FIRST_ORDER, -1, None, None)
        begin, updates = (ts, op_id), {(t, i): body for t, i, body in self.updates.get()}
        for batch in rows:
            for t, i, op, body in zip(batch["ts_us"], batch["op_id"], batch["op"], batch["body"]):
                place = (int(t), int(i))
                if op == "update":
                    updates[place] = body
                elif place > begin:
                    begin, start = place, None if op == "delete" else body
        updates = {place: body for place, body in updates.items() if place > begin}
        doc = jsondoc.parse_object(start)
        for place in sorted(updates):
            changed = None if doc is None else jsondoc.apply_update(doc, jsondoc.parse_object(updates[place]))
            doc = doc if changed is None else changed
        now = None if doc is None else jsondoc.dumps(doc)
        self.begin.update((*begin, start, now))
        if updates:
            self.updates.put([(*place, updates[place]) for place in sorted(updates)])
        else:
            self.updates.clear()
        if now != told:
            said = [(sign, body) for sign, body in ((-1, told), (1, now)) if body is not None]
            yield pd.DataFrame({"doc_key": [key[0]] * len(said), "sign": [s for s, _ in said],
                                "body": [b for _, b in said]})


def order_changes(oplog: DataFrame, exported: DataFrame) -> DataFrame:
    """(doc_key, sign, body): documents of orders taken back and told anew, as a stream."""
    ops = (validate_oplog_stream(oplog.filter(F.col("coll") == ORDERS)).filter("reason is null")
           .select("doc_key", "op_id", F.unix_micros("ts").alias("ts_us"), "op", "body"))
    return ops.groupBy("doc_key").transformWithStateInPandas(
        OrderState(), "doc_key string, sign int, body string", "Update", "None",
        initialState=exported.select("doc_key", "body").groupBy("doc_key"))


def run_status_view(oplog: DataFrame, exported: DataFrame, view: SnapshotTable, checkpoint: str,
                    available_now: bool = True):
    """Start the stream: after every micro-batch ``view`` holds the orders by status.

    ``exported`` are the documents (coll, doc_key, body) before all operations.  The
    view belongs to the checkpoint: a stream that starts afresh needs a new one.
    """
    spark = oplog.sparkSession
    exported = exported.filter(F.col("coll") == ORDERS).select("coll", "doc_key", "body")
    if view.read() is None:
        view.write(status_view(exported), 0)

    def add(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("coll", F.lit(ORDERS)).persist()
        rows = view.read(before=batch_id + 1)
        for sign in (-1, 1):
            told = status_view(changes.filter(F.col("sign") == sign))
            rows = rows.unionByName(told.withColumns({m: F.col(m) * sign for m in MEASURES}))
        view.write(rows.groupBy("status").agg(*[F.sum(m).alias(m) for m in MEASURES]).filter("n_orders > 0"),
                   batch_id + 1)
        changes.unpersist()

    writer = (order_changes(oplog, exported).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(add))
    if available_now:
        writer = writer.trigger(availableNow=True)
    # This kind of state needs the RocksDB store; a started stream keeps its settings.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def order_status_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "order-status")
    view = SnapshotTable(spark, f"{base}/view")
    oplog = file_stream(spark, data_dir, "oplog", glob="oplog.parquet")
    run_status_view(oplog, Sources(spark, data_dir, ORDERS).docs(), view, f"{base}/checkpoint").awaitTermination()
    return view.read()
