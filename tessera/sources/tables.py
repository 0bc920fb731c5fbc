"""Declared schemas and readers for the store exports.

Every reader passes an explicit schema, so a job never infers types from the
data and a file with an unexpected layout fails at the scan instead of
silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import prepare, table_path

DOC_DUMP = T.StructType([
    T.StructField("doc_key", T.StringType()),
    T.StructField("coll", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

OPLOG = T.StructType([
    T.StructField("op_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("shard", T.StringType()),
    T.StructField("coll", T.StringType()),
    T.StructField("doc_key", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("body", T.StringType()),
])

SHARD_CHUNKS = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("coll", T.StringType()),
    T.StructField("min_key", T.StringType()),
    T.StructField("max_key", T.StringType()),
    T.StructField("shard", T.StringType()),
])

CELL_DUMP = T.StructType([
    T.StructField("pk", T.StringType()),
    T.StructField("ck", T.TimestampType()),
    T.StructField("col", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("write_ts", T.LongType()),
    T.StructField("ttl", T.IntegerType()),
    T.StructField("node", T.StringType()),
    T.StructField("sstable", T.StringType()),
])

KV_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("db", T.IntegerType()),
    T.StructField("cmd", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("args", T.ArrayType(T.StringType())),
    T.StructField("dur_us", T.IntegerType()),
])

GRAPH_NODES = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("props", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("is_bot", T.BooleanType()),
])

GRAPH_EDGES = T.StructType([
    T.StructField("edge_id", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("rel", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

SCHEMAS = {
    "doc_dump": DOC_DUMP,
    "oplog": OPLOG,
    "shard_chunks": SHARD_CHUNKS,
    "cell_dump": CELL_DUMP,
    "kv_commands": KV_COMMANDS,
    "graph_nodes": GRAPH_NODES,
    "graph_edges": GRAPH_EDGES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export table from ``data_dir`` with its declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
