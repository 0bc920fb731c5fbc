"""Current documents in other shapes: cells of a wide-column store, masked copies, new shards."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import json_columns as J
from tessera.functions import jsondoc
from tessera.operators.frames import typed_frame
from tessera.operators.iterate import materialize
from tessera.operators.ranges import with_ranks
from tessera.plans.documents import ORDERS, USERS, Sources, assign_chunks

CELLS_SCHEMA = ("coll string, doc_key string, path string, json_type string, text_value string, "
                "num_value double")
_BATCH_CELLS = 20_000
NEW_CHUNKS = 24
# Names the secret of masked exports; without it every application draws its own.
SECRET_SETTING = "spark.tessera.masking.secret"
_OWN_SECRET = secrets.token_hex(32)


def document_cells(current: DataFrame) -> DataFrame:
    """One row per JSON value at any depth, the document itself included.

    See :func:`tessera.functions.jsondoc.cells_of` for the paths; a document can be
    rebuilt from its rows, numbers as doubles.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in CELLS_SCHEMA.split(",")]
        rows = []
        for batch in batches:
            for coll, key, body in zip(batch["coll"], batch["doc_key"], batch["body"]):
                for cell in jsondoc.cells_of(jsondoc.parse_object(body)):
                    rows.append((coll, key, *cell))
                    if len(rows) >= _BATCH_CELLS:
                        yield typed_frame(dict(zip(names, zip(*rows))), CELLS_SCHEMA)
                        rows = []
        if rows:
            yield typed_frame(dict(zip(names, zip(*rows))), CELLS_SCHEMA)

    return current.select("coll", "doc_key", "body").mapInPandas(run, CELLS_SCHEMA)


def write_cells(current: DataFrame, out_dir: str) -> None:
    """Write the cells of all documents, clustered by document."""
    (document_cells(current).repartitionByRange("coll", "doc_key", "path")
     .write.mode("overwrite").parquet(out_dir))


def masked(body: Column, secret: str) -> Column:
    """A user document with pseudonyms for its name and e-mail address.

    Pseudonyms are keyed digests (HMAC-SHA-256): nobody can test guesses without the
    secret.  Addresses that differ in case or outer white space only share one.
    """
    def pseudonym(kind: str, text: str) -> str:
        return hmac.new(secret.encode(), f"{kind}:{text}".encode(errors="surrogatepass"), hashlib.sha256).hexdigest()

    def mask(text):
        doc = jsondoc.parse_object(text)
        if doc is None:
            return None
        if isinstance(doc.get("email"), str):
            doc["email"] = f"{pseudonym('email', doc['email'].strip().lower())}@masked.invalid"
        if isinstance(doc.get("name"), str):
            doc["name"] = f"user {pseudonym('name', doc['name'])}"
        return jsondoc.dumps(doc)

    @F.pandas_udf("string")
    def of_bodies(bodies: pd.Series) -> pd.Series:
        return bodies.map(mask)

    return of_bodies(body)


def masked_users(current: DataFrame, secret: str) -> DataFrame:
    """Current user documents with pseudonyms: (user_key, body)."""
    return (current.filter(F.col("coll") == USERS)
            .select(F.col("doc_key").alias("user_key"), masked(F.col("body"), secret).alias("body")))


def reshard_orders(current: DataFrame, chunks: DataFrame, n_chunks: int = NEW_CHUNKS) -> DataFrame:
    """The chunk and shard of every order under the new shard key (user, order).

    Orders are ranked by the key (no user first) and cut into ``n_chunks`` chunks
    whose sizes differ by one at most, so a user with very many orders gets several.
    The shards of ``chunks`` take neighbouring chunks in turn.
    Columns: order_key, user_key, chunk_no, new_shard, moved.
    """
    orders = materialize(current.filter(F.col("coll") == ORDERS).select(
        "coll", "doc_key", J.string_at(J.as_variant(F.col("body")), "$.user['$oid']").alias("user_key")))
    ranked = (with_ranks(orders, [], ["user_key", "doc_key"])
              .withColumn("chunk_no", F.expr(f"(rank - 1) * {n_chunks} div group_size + 1").cast("int")))
    shards = chunks.filter("shard is not null").agg(F.array_sort(F.collect_set("shard")).alias("shards"))
    place = F.expr(f"(chunk_no - 1) * size(shards) div {n_chunks}").cast("int")
    new_map = (shards.withColumn("chunk_no", F.explode(F.sequence(F.lit(1), F.lit(n_chunks))))
               .select("chunk_no", F.get("shards", place).alias("new_shard")))
    old = assign_chunks(orders, chunks).select("doc_key", F.col("shard").alias("old_shard"))
    return (ranked.join(new_map, "chunk_no").join(old, "doc_key", "left")
            .select(F.col("doc_key").alias("order_key"), "user_key", "chunk_no", "new_shard",
                    (~F.coalesce(F.col("old_shard") == F.col("new_shard"), F.lit(False))).alias("moved")))


def write_resharded(current: DataFrame, plan: DataFrame, out_dir: str) -> None:
    """Write the new chunk map (first key of each chunk) and the orders by new shard."""
    (plan.groupBy("chunk_no", "new_shard")
     .agg(F.min(F.struct("user_key", "order_key")).alias("min_key"), F.count("*").alias("n_orders"))
     .orderBy("chunk_no").write.mode("overwrite").parquet(f"{out_dir}/chunks"))
    (plan.join(current.filter(F.col("coll") == ORDERS).select(F.col("doc_key").alias("order_key"), "body"), "order_key")
     .repartition("chunk_no").write.mode("overwrite").partitionBy("new_shard").parquet(f"{out_dir}/orders"))


def docs_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_cells(Sources(spark, data_dir).current())


def doc_masked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked users; the secret is the setting ``spark.tessera.masking.secret``."""
    return masked_users(Sources(spark, data_dir, USERS).current(), spark.conf.get(SECRET_SETTING, _OWN_SECRET))


def doc_reshard_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir, ORDERS)
    # The new map deals to all shards, also those that hold no orders yet.
    return reshard_orders(s.current(), Sources(spark, data_dir).chunks)
