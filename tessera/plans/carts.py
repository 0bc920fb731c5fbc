"""Shopping carts of the cache and the document store against the stock of products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import json_columns as J
from tessera.operators.iterate import materialize
from tessera.plans import kv
from tessera.plans.documents import PRODUCTS, SESSIONS, Sources
from tessera.sources.tables import read_table


def cart_stock(sets: DataFrame, current: DataFrame) -> DataFrame:
    """Products in carts, with the carts that hold them and the units in stock.

    ``sets`` are the cache's sets (key, member), of which those named ``cart:...`` are
    carts; ``current`` holds the sessions, each with a cart, and the products.  A
    cart counts once per product.  ``stock`` is null if unknown, ``short`` then too.
    Columns: sku, title, known, cache_carts, session_carts, stock, short.
    """
    v = J.as_variant(F.col("body"))
    sessions = (current.filter(F.col("coll") == SESSIONS)
                .select("doc_key", F.explode(J.array_at(v, "$.cart")).alias("item"))
                .select("doc_key", J.string_at(F.col("item"), "$").alias("sku")).filter("sku is not null").distinct())
    held = (sets.filter(F.col("key").startswith("cart:")).select(F.col("member").alias("sku"), F.lit(1).alias("cache"))
            .unionByName(sessions.select("sku", F.lit(0).alias("cache"))))
    carts = held.groupBy("sku").agg(F.sum("cache").alias("cache_carts"), F.sum(1 - F.col("cache")).alias("session_carts"))
    products = current.filter(F.col("coll") == PRODUCTS).select(
        F.col("doc_key").alias("sku"), J.string_at(v, "$.title").alias("title"), J.integer_at(v, "$.stock").alias("stock"),
        F.lit(True).alias("known"))
    return (carts.join(products, "sku", "left")
            .select("sku", "title", F.coalesce("known", F.lit(False)).alias("known"), "cache_carts", "session_carts",
                    "stock", (F.col("cache_carts") + F.col("session_carts") > F.col("stock")).alias("short")))


def cart_stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_stock(kv.set_members(read_table(spark, data_dir, "kv_commands")),
                      materialize(Sources(spark, data_dir, SESSIONS, PRODUCTS).current()))
