"""Which secondary indexes would serve the updates of the change stream."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import jsondoc
from tessera.operators.iterate import materialize
from tessera.operators.ranges import with_ranks
from tessera.plans.documents import Sources

# Up to so many paths are sent to every machine, so that values of other paths don't move.
BROADCAST_PATHS = 10_000


def _addressed(text: str) -> list[dict]:
    """The paths that an update names (``own``), and the paths above them."""
    update = jsondoc.parse_object(text) or {}
    named = {path for fields in update.values() for path in fields}
    above = {path[:i] for path in named for i, c in enumerate(path) if c == "."}
    return [{"path": jsondoc.storable(p), "own": p in named} for p in named | above]


@F.pandas_udf(T.ArrayType(T.StructType().add("path", T.StringType()).add("own", T.BooleanType())))
def addressed_paths(body: pd.Series) -> pd.Series:
    return body.map(_addressed)


def _values(text: str) -> list[dict]:
    """(path, digest of the value) of every field that is not null, through nested objects."""
    found, left = [], [("", jsondoc.parse_object(text) or {})]
    while left:
        prefix, fields = left.pop()
        for name, value in fields.items():
            if value is None or "." in name:  # a dot in a path always leads to a nested field
                continue
            digest = hashlib.sha256(jsondoc.canonical(value).encode()).hexdigest()
            found.append({"path": jsondoc.storable(prefix + name), "value": digest})
            if isinstance(value, dict):
                left.append((f"{prefix}{name}.", value))
    return found


@F.pandas_udf(T.ArrayType(T.StructType().add("path", T.StringType()).add("value", T.StringType())))
def values_by_path(body: pd.Series) -> pd.Series:
    return body.map(_values)


def index_usage(ops: DataFrame, current: DataFrame) -> DataFrame:
    """Rate an index on every path that an update names.

    It serves the updates of its collection that address the path or one below it.
    ``ops`` are valid operations, each once; ``current`` the documents after them,
    which tell how many have the field and how many different values.
    Columns: coll, rank, path, n_ops, n_docs, share, n_with, n_values.
    """
    # Stored, as updates are counted by path and by collection.
    updates = materialize(ops.filter("op = 'update'")
                          .select("coll", "doc_key", addressed_paths("body").alias("paths")))
    named = (updates.select("coll", "doc_key", F.explode("paths").alias("p"))
             .select("coll", "doc_key", "p.path", "p.own"))
    # An update names a path once; ancestors are listed once per update, too.
    served = (named.groupBy("coll", "path", "doc_key").agg(F.count("*").alias("n"), F.max("own").alias("own"))
              .groupBy("coll", "path").agg(F.sum("n").alias("n_ops"), F.count("*").alias("n_docs"),
                                           F.max("own").alias("own"))
              .filter("own").drop("own"))
    served = materialize(served.join(updates.groupBy("coll").agg(F.count("*").alias("n_updates")), "coll"))
    wanted = served.select("coll", "path")
    if wanted.count() <= BROADCAST_PATHS:  # else documents with ever new field names could fill memory
        wanted = F.broadcast(wanted)
    values = (current.select("coll", F.explode(values_by_path("body")).alias("v"))
              .select("coll", "v.path", "v.value").join(wanted, ["coll", "path"], "left_semi")
              .groupBy("coll", "path", "value").agg(F.count("*").alias("n"))
              .groupBy("coll", "path").agg(F.sum("n").alias("n_with"), F.count("*").alias("n_values")))
    rated = served.join(values, ["coll", "path"], "left").fillna(0, ["n_with", "n_values"])
    return (with_ranks(rated, ["coll"], [F.desc("n_ops"), F.desc("n_values"), "path"])
            .select("coll", F.col("rank").cast("int").alias("rank"), "path", "n_ops", "n_docs",
                    (F.col("n_ops") / F.col("n_updates")).alias("share"), "n_with", "n_values"))


def doc_index_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return index_usage(s.ops(), s.current())
