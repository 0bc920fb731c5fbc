"""Wide-column jobs against a plain replay of the merge rules, and their laws."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import cells

from helpers import norm, spark_rows


def _order(r):
    v = r["value"]
    nan = v is not None and math.isnan(v)
    return (r["write_ts"], r["kind"] == "tombstone", nan, -math.inf if v is None or nan else v)


def resolve(rows):
    """{cell: (deleted, value, write_ts or None)} under the merge rules, ignoring TTL."""
    best, rt, pt = {}, defaultdict(lambda: -1), defaultdict(lambda: -1)
    for r in rows:
        if r["kind"] == "row_tombstone":
            rt[(r["pk"], r["ck"])] = max(rt[(r["pk"], r["ck"])], r["write_ts"])
        elif r["kind"] == "partition_tombstone":
            pt[r["pk"]] = max(pt[r["pk"]], r["write_ts"])
        else:
            k = (r["pk"], r["ck"], r["col"])
            if k not in best or _order(r) > _order(best[k]):
                best[k] = r
    out = {}
    for k, r in best.items():
        if r["kind"] == "tombstone":
            out[k] = (True, None, r["write_ts"])
        elif max(rt[(k[0], k[1])], pt[k[0]]) >= r["write_ts"]:
            out[k] = (True, None, None)
        else:
            out[k] = (False, r["value"], r["write_ts"])
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, pq.read_table(os.path.join(data_dir, "cell_dump.parquet")).to_pylist()


def test_quorum_consistency(spark, case):
    data_dir, rows = case
    merged = resolve(rows)
    nodes = defaultdict(list)
    replicas = defaultdict(set)
    for r in rows:
        nodes[r["node"]].append(r)
        replicas[r["pk"]].add(r["node"])
    per_node = {n: resolve(rs) for n, rs in nodes.items()}
    same = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float)
                                   and math.isnan(a) and math.isnan(b))
    want = []
    for k, (deleted, value, wts) in merged.items():
        agree = 0
        for n in replicas[k[0]]:
            st = per_node[n].get(k)
            if st is None:
                continue
            if deleted and st[0]:
                agree += 1
            elif not deleted and not st[0] and same(st[1], value):
                agree += 1
        if agree * 2 <= len(replicas[k[0]]):
            want.append((k[0], norm(k[1]), k[2], deleted, norm(value), wts, agree,
                         len(replicas[k[0]])))
    assert spark_rows(cells.quorum_consistency(spark, data_dir)) == sorted(want, key=repr)


def test_compaction_keeps_every_cell(spark, case):
    data_dir, rows = case
    now, grace, second = cells.to_micros(cells.COMPACTION_NOW), 10 * 86_400_000_000, 1_000_000
    best = {}
    for r in rows:
        if r["kind"] in ("cell", "tombstone"):
            k = (r["pk"], r["ck"], r["col"])
            rank = (*_order(r), -1 if r["ttl"] is None else r["ttl"])
            if k not in best or rank > best[k][0]:
                best[k] = (rank, r)
    want = []
    for k, (deleted, value, wts) in resolve(rows).items():
        r = best[k][1]
        if deleted and wts is None:
            continue
        expiry = None if r["ttl"] is None else r["write_ts"] + r["ttl"] * second
        dead = wts if deleted else expiry if expiry is not None and expiry <= now else None
        if dead is None:
            want.append((k[0], norm(k[1]), k[2], "cell", norm(value), wts))
        elif dead > now - grace:
            want.append((k[0], norm(k[1]), k[2], "tombstone", None, r["write_ts"]))
    got = cells.sstable_compaction(spark, data_dir).filter("kind IN ('cell', 'tombstone')")
    assert spark_rows(got, ["pk", "ck", "col", "kind", "value", "write_ts"]) == sorted(want, key=repr)


def test_wide_rows_round_trip_to_live_cells(spark, case):
    data_dir, _ = case
    live = cells.sstable_compaction(spark, data_dir).filter(
        "kind = 'cell' AND value IS NOT NULL AND col IS NOT NULL")
    back = cells.wide_rows_to_cells(spark, data_dir)
    assert spark_rows(back) == spark_rows(live.select("pk", "ck", "col", "value"))


def test_read_at_compaction_time_equals_live_cells(spark, case):
    data_dir, _ = case
    df = cells._cells(spark, data_dir)
    df = df.filter(df["write_ts"] <= cells.to_micros(cells.COMPACTION_NOW))  # compaction keeps later writes
    at_now = cells.read_as_of(df, cells.COMPACTION_NOW)
    live = cells.compact(df).filter("kind = 'cell'").select("pk", "ck", "col", "value", "write_ts")
    assert spark_rows(at_now) == spark_rows(live)


def test_quantiles_within_rank_error(spark, case):
    data_dir, rows = case
    vals, counts = defaultdict(list), defaultdict(int)
    for k, (deleted, value, _) in resolve(rows).items():
        if not deleted and not (value is not None and math.isnan(value)):
            counts[k[2]] += 1  # readings without a value count, too
            vals[k[2]] += [] if value is None else [value]
    got = {r["col"]: r for r in cells.reading_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(vals)
    for col, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[col]["n"] == counts[col]
        for q, name in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[col][name]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_writers(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    compacted = cells.write_compacted(spark, data_dir, str(tmp_path / "compacted"))
    assert spark_rows(compacted.select(*cells.sstable_compaction(spark, data_dir).columns)) == \
        spark_rows(cells.sstable_compaction(spark, data_dir))
    plan = cells.replica_repair_diff(spark, data_dir)
    cells.write_repair_streams(plan, str(tmp_path / "repair"))
    streams = spark.read.parquet(str(tmp_path / "repair"))
    want = sorted((node, r["pk"], r["write_ts"]) for r in plan.collect() for node in r["missing_nodes"])
    got = sorted((r["target_node"], r["pk"], r["write_ts"]) for r in streams.collect())
    assert got == want


def plain_grid(readings):
    """(pk, col, ts, value, measured, gap_s) by walking through each series; times in microseconds."""
    series, rows = {}, []
    for pk, col, t, value in readings:
        series.setdefault((pk, col), []).append((t, value))
    for (pk, col), points in series.items():
        points.sort()
        step, i = 900 * 10 ** 6, 0
        for at in range(-(-points[0][0] // step) * step, points[-1][0] + 1, step):
            while i + 1 < len(points) and points[i + 1][0] <= at:
                i += 1
            (t, a) = points[i]
            if t == at:
                rows.append((pk, col, at, a, True, 0))
            else:
                u, b = points[i + 1]
                rows.append((pk, col, at, a + (b - a) * (at - t) / (u - t), False, (u - t) // 10 ** 6))
    return sorted(rows, key=lambda r: (r[0], r[1] or "", r[2]))


def check_grid(got, want):
    got = sorted([tuple(r) for r in got.selectExpr("pk", "col", "unix_micros(ts)", "value", "measured", "gap_s").collect()],
                 key=lambda r: (r[0], r[1] or "", r[2]))
    assert [r[:3] + r[4:] for r in got] == [r[:3] + r[4:] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_grid_fill_equals_a_walk_through_each_series(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = cells.readings(cells._cells(spark, data_dir)).filter("ck is not null and value is not null")
    plain = [tuple(r) for r in rows.selectExpr("pk", "col", "unix_micros(ck)", "value").collect()]
    check_grid(cells.reading_grid_fill(spark, data_dir), plain_grid(plain))


MADE_UP = "pk string, ck timestamp_ntz, col string, kind string, value double, write_ts long, ttl int, node string"


def made_up_cells(spark, *readings):
    """Cells written once each, from (pk, col, ISO time or None, value)."""
    rows = [(pk, None if t is None else datetime.fromisoformat(t), col, "cell", value, i, None, "n1")
            for i, (pk, col, t, value) in enumerate(readings)]
    return spark.createDataFrame(rows, MADE_UP).withColumn("ck", F.col("ck").cast("timestamp"))


def test_grid_fill_of_long_gaps_and_single_readings(spark):
    made_up = [("d", "temp", "2020-01-01T00:00:00", 1.0), ("d", "temp", "2023-01-01T00:07:00", 5.0),
               ("d", None, "1969-12-31T23:50:00", 1.0), ("d", None, "1970-01-01T00:20:00", 4.0),
               ("e", "temp", "2020-01-01T00:15:00", 7.0), ("f", "temp", "2020-01-01T00:16:00", 7.0)]
    plain = [(pk, col, int(datetime.fromisoformat(t + "+00:00").timestamp()) * 10 ** 6, v) for pk, col, t, v in made_up]
    source = made_up_cells(spark, *made_up, ("e", "temp", None, 1.0), ("f", "temp", "2021-01-01T00:00:00", None),
                           ("f", "temp", "2021-01-02T00:00:00", float("nan")))
    check_grid(cells.fill_grid(source), plain_grid(plain))


def test_readings_without_a_value_count_and_nan_does_not(spark):
    source = made_up_cells(spark, ("d", "temp", "2026-02-01T00:01:00", 2.0), ("d", "temp", "2026-02-01T00:02:00", None),
                           ("d", "temp", "2026-02-01T00:03:00", float("nan")), ("d", "temp", "2026-02-01T09:00:00", None))
    hourly = {r["hour_start"].hour: tuple(r)[3:] for r in cells.hourly_rollup(source).collect()}
    assert hourly == {0: (2, 2.0, 2.0, 2.0), 9: (1, None, None, None)}
    assert [(r["ck"].hour, r["value"]) for r in cells.latest_readings(source).collect()] == [(9, None)]
    assert [r["gap_minutes"] for r in cells.reading_gaps(source).collect()] == [538]
    assert [tuple(r) for r in cells.reading_quantiles(source).collect()] == [("temp", 3, 2.0, 2.0, 2.0)]
