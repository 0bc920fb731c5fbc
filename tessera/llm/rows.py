"""Rows of documents told apart where ``doc_id`` doesn't do it.

Jobs that compare documents order and join them by ``doc_id``.  Where rows share
an id or have none, the jobs run on numbers of the distinct rows instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.iterate import materialize


def ids_are_unique(docs: DataFrame) -> bool:
    """Whether every row has a ``doc_id`` of its own."""
    return docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1 or doc_id is null").isEmpty()


def _digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def numbered(docs: DataFrame) -> DataFrame:
    """(_id, _digest, _row, _copies) of every distinct ``doc_id`` and ``text``.

    ``_row`` ascends with the id and then the text's digest; rows without an id
    come last.  Null texts count as empty.
    """
    return materialize(
        docs.select(F.col("doc_id").alias("_id"), _digest().alias("_digest"))
        .groupBy("_id", "_digest").agg(F.count("*").alias("_copies"))
        .orderBy(F.col("_id").asc_nulls_last(), "_digest")
        .withColumn("_row", F.monotonically_increasing_id()))


def with_numbers(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``rows``, the result of :func:`numbered` or a part of it."""
    return (docs.withColumn("_text", _digest())
            .join(rows, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_digest")))
            .drop("_text"))


def distinct_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The distinct rows as documents: ``doc_id`` (their number) and ``text``."""
    return (with_numbers(docs.select("doc_id", "text"), rows)
            .groupBy("_row").agg(F.max("text").alias("text")).withColumnRenamed("_row", "doc_id"))


def each_copy(found: DataFrame, rows: DataFrame) -> DataFrame:
    """``found`` (``doc_id`` is a number) once for every copy of its row.

    ``doc_id`` is the real one again; ``_copy`` counts from 1.
    """
    return (found.withColumnRenamed("doc_id", "_row").join(rows.drop("_digest"), "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
            .withColumnRenamed("_id", "doc_id"))
