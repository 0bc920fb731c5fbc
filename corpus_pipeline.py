"""From raw documents to token ids: the stages of a training corpus in order.

Every stage is a function of ``(spark, docs, data_dir)``.  It gets what the one
before it has kept, written as Parquet and read again, so a lost executor never
makes an earlier stage run twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, minhash, mixing, quality, surrogates
from tessera.llm.tables import prepare, read_table
from tessera.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules' votes accept."""
    prepare(spark)
    return quality.good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near copies."""
    prepare(spark)
    return minhash.without_near_duplicates(docs, words=5, percent=80)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with made-up values in place of personal data."""
    prepare(spark)
    replaced = surrogates.with_surrogates(docs, key="corpus")
    return (replaced.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text"))
                                .otherwise(F.col("n_chars")).cast("long"))
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    prepare(spark)
    return mixing.mix(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same bytes."""
    prepare(spark)
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decoded("token_ids", ranks)
    return byte_bpe.with_token_ids(docs, ranks).select(
        "doc_id", "lang", "source", "token_ids", F.floor(F.length("token_ids") / 4).alias("n_tokens"),
        (decoded == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("round_trip"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; what the last one returns."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        if i:
            docs.write.parquet(f"{folder}/{i}")
            docs = spark.read.parquet(f"{folder}/{i}")
        docs = stage(spark, docs, data_dir)
    return docs
