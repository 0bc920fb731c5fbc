"""Streaming jobs: final tables equal batch results, restarts lose and repeat nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import documents
from tessera.sources.tables import read_table

from helpers import spark_rows


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def split_table(data_dir, table, out_dir, parts):
    """Write ``table`` as ``parts`` files in reverse row order (late rows arrive first)."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    t = t.take(list(range(t.num_rows - 1, -1, -1)))
    os.makedirs(out_dir, exist_ok=True)
    size = (t.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


def batch_last_ops(spark, data_dir):
    ops = documents.ingest_oplog(read_table(spark, data_dir, "oplog"))[0]
    return (ops.groupBy("coll", "doc_key")
            .agg(F.max(F.struct("ts", "op_id", "op")).alias("l"), F.count("*").alias("n_ops"))
            .select("coll", "doc_key", F.col("l.op_id").alias("last_op_id"),
                    F.col("l.ts").alias("last_ts"), F.col("l.op").alias("last_op"),
                    (F.col("l.op") == "delete").alias("deleted"), "n_ops"))


def test_merge_resumes_and_applies_each_operation_once(spark, data_dir, tmp_path):
    src = documents.Sources(spark, data_dir)
    base, ops = src.docs(), src.ops()
    state = str(tmp_path / "state")
    early = ops.filter(F.col("ts") < F.lit("2026-02-07").cast("timestamp"))
    documents.apply_new_operations(spark, base, early, state)
    documents.apply_new_operations(spark, base, ops, state)
    final = documents.apply_new_operations(spark, base, ops, state)
    want = documents.state_at(documents.version_history(base, ops))
    assert spark_rows(final.select(*want.columns)) == spark_rows(want)
