"""What happened to orders: prices in force when they were placed, time spent in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import json_columns as J
from tessera.functions.timeutil import MICROS_PER_SECOND
from tessera.operators.iterate import materialize
from tessera.operators.joins import join_nulls_equal
from tessera.operators.ordered import running_extremes
from tessera.operators.ranges import join_as_of, with_ranks
from tessera.plans import documents
from tessera.plans.documents import FIRST_ORDER, HOUR_US, ORDERS, PRODUCTS, Sources


def _in_order(history: DataFrame) -> DataFrame:
    """Versions with the columns that order them within a key; the exported one comes first."""
    return (history.withColumn("ord_ts", F.coalesce(F.unix_micros("valid_from"), F.lit(FIRST_ORDER)))
            .withColumn("ord_id", F.coalesce("op_id", F.lit(-1))))


def prices_as_of(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every ordered item with its product's list price when the order was placed.

    ``items`` are those of :func:`documents.placed_items`, ``products`` the products'
    version history.  Items without a sku are left out.  ``list_price`` is null if
    the order has no time, or the product didn't exist then or had no usable price.
    Columns: order_key, pos, sku, order_ts, price, list_price, ratio.
    """
    items = (items.filter("sku is not null").select("order_key", "pos", "sku", "order_ts", "price")
             .withColumn("placed", F.coalesce(F.unix_micros("order_ts"), F.lit(FIRST_ORDER - 1))))
    versions = _in_order(products).select(
        F.col("doc_key").alias("sku"), "ord_ts", "ord_id",
        documents.price_at(J.as_variant(F.col("body")), "$.price").alias("list_price"))
    return (join_as_of(items, versions, ["sku"], "placed", ["ord_ts", "ord_id"], ["list_price"])
            .select("order_key", "pos", "sku", "order_ts", "price", "list_price",
                    F.try_divide("price", "list_price").alias("ratio")))


def status_stays(orders: DataFrame) -> DataFrame:
    """Each completed stay of an order in one status, from the orders' version history.

    A stay is a run of versions with equal status (null if missing or no text); it
    ends with the version that has another status or deletes the order.
    Columns: doc_key, ord_ts, ord_id, from_status, to_status, deleted, length_us
    (null for stays that began before the export).
    """
    h = _in_order(orders).select("doc_key", "ord_ts", "ord_id", "deleted",
                                 J.string_at(J.as_variant(F.col("body")), "$.status").alias("status"))
    order, hour = ["ord_ts", "ord_id"], F.floor(F.col("ord_ts") / HOUR_US).cast("bigint")
    version = F.struct(*order, "deleted", "status")
    seen = running_extremes(h, ["doc_key"], order, hour, [("last", version, "max_before")])
    same = (F.col("last.deleted") == F.col("deleted")) & F.col("last.status").eqNullSafe(F.col("status"))
    changes = seen.filter(F.col("last").isNull() | ~same).drop("last")
    ended = running_extremes(changes, ["doc_key"], order, hour, [("next", version, "min_after")])
    length = F.when(F.col("ord_ts") > FIRST_ORDER, F.col("next.ord_ts") - F.col("ord_ts"))
    return (ended.filter("not deleted and next is not null")
            .select("doc_key", *order, F.col("status").alias("from_status"), F.col("next.status").alias("to_status"),
                    F.col("next.deleted").alias("deleted"), length.alias("length_us")))


def status_transitions(orders: DataFrame) -> DataFrame:
    """Moves from status to status, with the exact median and longest time before them."""
    move = ["from_status", "to_status", "deleted"]
    stays = materialize(status_stays(orders))
    totals = stays.groupBy(*move).agg(
        F.count("*").alias("n_moves"), F.count("length_us").alias("n_timed"),
        (F.max("length_us") / MICROS_PER_SECOND).alias("max_s"))
    ranked = with_ranks(stays.filter("length_us is not null").select(*move, "length_us", "doc_key", "ord_ts", "ord_id"),
                        move, ["length_us", "doc_key", "ord_ts", "ord_id"])
    medians = (ranked.filter(F.col("rank") == F.ceil(F.col("group_size") / 2))
               .select(*move, (F.col("length_us") / MICROS_PER_SECOND).alias("median_s")))
    return (join_nulls_equal(totals, medians, move, "left")
            .select(*move, "n_moves", "n_timed", "median_s", "max_s"))


def order_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices_as_of(documents.placed_items(Sources(spark, data_dir, ORDERS).current()),
                        Sources(spark, data_dir, PRODUCTS).history())


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_transitions(Sources(spark, data_dir, ORDERS).history())
