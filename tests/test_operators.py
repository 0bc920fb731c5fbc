"""Reusable operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tessera.operators import ordered
from tessera.operators.components import components
from tessera.operators.fold import Folder, fold_by_key
from tessera.operators.ordered import busiest_keys, running_extremes
from tessera.operators.topk import top_k


def _rows(n=600, seed=7):
    # Made-up rows: one hot key holds most of them, with ties and nulls.
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}"
        score = rnd.choice([None, 1, 2, 2, 3, 5, 8])
        out.append((key, i, score, rnd.randint(0, 40)))
    return out


def test_top_k_salted_equals_plain(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, id int, score int, hour int")
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = sorted(tuple(r) for r in top_k(df, ["key"], order, 5, salt=F.xxhash64("id"), buckets=7)
                 .select("key", "rank", "id").collect())
    want = []
    for key in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == key),
                        key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))[:5]
        want += [(key, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_busiest_keys_are_few_and_large(spark, monkeypatch):
    rows = [("hot", i) for i in range(50)] + [(None, 1)] * 40 + [("warm", 2)] * 30 + [("cold", 3)] * 10
    df = spark.createDataFrame(rows, "key string, n int")

    def busy():
        return {tuple(r) for r in busiest_keys(df, ["key"], F.max("n")).collect()}

    assert busy() == set()
    monkeypatch.setattr(ordered, "BUSY_ROWS", 10)
    assert busy() == {("hot", 49), (None, 1), ("warm", 2)}
    monkeypatch.setattr(ordered, "BUSY_KEYS", 2)
    assert busy() == {("hot", 49), (None, 1)}


def test_running_extremes_match_sequential_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, id int, score int, hour int")
    mark = F.when(F.col("score") == 2, F.col("id"))
    # Buckets must grow with the order: slices of 50 ids.
    out = running_extremes(df, ["key"], ["id"], F.floor(F.col("id") / 50),
                           [("upto", mark, "max_upto"), ("before", mark, "max_before"),
                            ("after", mark, "min_after")])
    got = {r["id"]: (r["upto"], r["before"], r["after"]) for r in out.collect()}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        marks = [r[1] if r[2] == 2 else None for r in seq]
        for i, r in enumerate(seq):
            before = [m for m in marks[:i] if m is not None]
            after = [m for m in marks[i + 1:] if m is not None]
            upto = before + ([marks[i]] if marks[i] is not None else [])
            assert got[r[1]] == (max(upto) if upto else None, max(before) if before else None,
                                 min(after) if after else None)


def test_fold_handles_keys_split_across_batches(spark):
    class Sum(Folder):
        def start(self, key):
            self.key, self.total, self.count = key[0], 0, 0
            return []

        def feed(self, rows):
            for v in rows["v"]:
                self.total += v
                self.count += 1
            return []

        def end(self):
            return [(self.key, self.total, self.count)]

    rows = [("hot", i, i) for i in range(250)] + [(f"k{i % 7}", i, 1) for i in range(40)]
    df = spark.createDataFrame(rows, "key string, seq int, v int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = sorted(tuple(r) for r in fold_by_key(df, ["key"], ["seq"], Sum,
                                                    "key string, total bigint, n bigint",
                                                    partitions=3).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for key, _, v in rows:
        t, n = want.get(key, (0, 0))
        want[key] = (t + v, n + 1)
    assert got == sorted((k, t, n) for k, (t, n) in want.items())


def test_time_buckets_split_a_hot_key(spark):
    base = datetime(2026, 2, 1)
    rows = [("hot", base + timedelta(minutes=7 * i), i) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, id int")
    out = running_extremes(df, ["key"], ["ts", "id"], F.date_trunc("hour", "ts"),
                           [("prev", F.col("id"), "max_before")])
    got = {r["id"]: r["prev"] for r in out.collect()}
    assert got == {i: (i - 1 if i else None) for i in range(300)}


def test_components_of_a_long_path_and_a_star(spark):
    path = spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    star = spark.range(500).selectExpr("10000L AS a", "10000L - id AS b")
    loop = spark.createDataFrame([(7777777, 7777777), (None, 5)], "a long, b long")
    found = components(path.union(star).union(loop))
    sizes = {r["component"]: r["count"] for r in found.groupBy("component").count().collect()}
    assert sizes == {0: 2001, 9501: 500}
