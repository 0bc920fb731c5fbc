"""Cache hit ratios against a plain least-recently-used cache."""

from __future__ import annotations

import os
from collections import OrderedDict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.plans import cache_sizing


def lru_hits(touches, size):
    cache, hits = OrderedDict(), 0
    for key in touches:
        if key in cache:
            hits += 1
            cache.move_to_end(key)
        else:
            cache[key] = True
            if len(cache) > size:
                cache.popitem(last=False)
    return hits


def expected(touches):
    sizes = [1]
    while sizes[-1] < len(set(touches)):
        sizes.append(sizes[-1] * 2)
    return {c: (len(touches), lru_hits(touches, c) / len(touches)) for c in sizes}


def result(df):
    return {r["cache_keys"]: (r["n_access"], r["hit_ratio"]) for r in df.collect()}


def test_earlier_and_smaller():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 200):
        values = rng.integers(-1, n + 1, n)
        want = [sum(v < values[i] for v in values[:i]) for i in range(n)]
        assert cache_sizing.earlier_and_smaller(values).tolist() == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hit_ratio_of_command_log(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = pq.read_table(os.path.join(data_dir, "kv_commands.parquet"), columns=["ts", "seq", "db", "key"]).to_pylist()
    rows = sorted((r for r in rows if r["key"] is not None), key=lambda r: (r["ts"], r["seq"]))
    want = expected([(r["db"], r["key"]) for r in rows])
    assert result(cache_sizing.kv_hit_ratio_by_size(spark, data_dir)) == want
    commands = cache_sizing.read_table(spark, data_dir, "kv_commands")
    assert result(cache_sizing.hit_ratio_by_size(commands, block_size=150)) == want


def test_small_blocks_with_a_hot_key(spark):
    # A made-up log: one key has a third of all commands; databases share key names.
    rng = np.random.default_rng(2)
    keys = [(0, "hot") if rng.random() < .33 else (int(rng.integers(2)), f"k{rng.zipf(1.3) % 60}") for _ in range(900)]
    rows = [(i, i // 3, db, key) for i, (db, key) in enumerate(keys)]
    commands = (spark.createDataFrame(rows + [(9999, 5, 0, None)], "seq long, s long, db int, key string")
                .selectExpr("seq", "timestamp_seconds(s) as ts", "db", "key"))
    for size in (7, 64, 2000):
        assert result(cache_sizing.hit_ratio_by_size(commands, block_size=size)) == expected(keys)
    assert result(cache_sizing.hit_ratio_by_size(commands.filter("key = 'none'"))) == {1: (0, None)}
