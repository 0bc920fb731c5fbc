"""Reader of the corpus tables (documents, pages, embeddings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import session
from tessera.session import table_path

# Rows hold whole texts: Python workers get fewer of them at a time than
# Spark's default of 10,000, and so need less memory.
BATCH_ROWS = 1_000


def prepare(spark: SparkSession) -> None:
    """Session settings that the corpus jobs rely on."""
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` doesn't have, whatever the case."""
    taken = {c.lower() for c in df.columns}
    prefix = "_"
    while any((prefix + n).lower() in taken for n in names):
        prefix += "_"
    return [prefix + n for n in names]
