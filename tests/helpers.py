"""Comparison helpers for tests."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

TABLES = ["doc_dump", "oplog", "shard_chunks", "cell_dump", "kv_commands", "graph_nodes",
          "graph_edges"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """(column names, rows) of ``sql`` over the export tables in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), digits)
    except ImportError:
        pass
    return v


def spark_rows(df, columns=None, digits: int = 9) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(norm(r[c], digits) for c in columns) for r in df.collect()), key=repr)


def assert_matches_sql(spark_df, data_dir: str, sql: str, digits: int = 9):
    names, rows = duck(data_dir, sql)
    index = [names.index(c) for c in spark_df.columns]
    want = sorted((tuple(norm(r[i], digits) for i in index) for r in rows), key=repr)
    got = spark_rows(spark_df, digits=digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
