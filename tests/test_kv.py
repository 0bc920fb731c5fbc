"""Key-value replays against a plain sequential replay of the whole log."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from tessera.plans import kv

from helpers import norm, spark_rows

END_US = 1771113600000000
TYPED = {"HSET", "HDEL", "LPUSH", "RPOP", "SADD", "SREM", "ZADD", "ZINCRBY"}
NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _us(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(round(ts.timestamp() * 1_000_000))


def _int(text):
    if text is None or not re.match(r"^[+-]?[0-9]+$", text):
        return None
    v = int(text)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def load(data_dir):
    t = pq.read_table(os.path.join(data_dir, "kv_commands.parquet")).to_pylist()
    for r in t:
        r["ts_us"] = _us(r["ts"])
        r["c"] = r["cmd"].upper()
        r["args"] = list(r["args"] or [])
    return sorted(t, key=lambda r: (r["ts_us"], r["seq"]))


def replay(rows):
    """Sequential replay of every key; returns all final states and per-command facts."""
    typed = {(r["db"], r["key"]) for r in rows if r["key"] is not None and r["c"] in TYPED}
    strings, hashes, lists, sets, zsets = {}, defaultdict(dict), defaultdict(list), defaultdict(set), defaultdict(dict)
    scope = {"HSET": set(), "LPUSH": set(), "SADD": set(), "Z": set()}
    gets, errors = [], {}
    for r in rows:
        k = (r["db"], r["key"])
        c, a, ts = r["c"], r["args"], r["ts_us"]
        if r["key"] is None:
            continue
        if k not in typed:
            cur = strings.get(k)
            if cur is not None and cur[1] is not None and cur[1] <= ts:
                strings.pop(k)
                cur = None
            if c == "SET":
                if len(a) == 1:
                    strings[k] = (a[0], None)
                elif (len(a) == 3 and a[1].upper() == "EX" and re.match(r"^[0-9]+$", a[2])
                      and int(a[2]) > 0):
                    strings[k] = (a[0], ts + int(a[2]) * 1_000_000)
                else:
                    errors[r["seq"]] = "syntax"
            elif c == "DEL":
                strings.pop(k, None)
            elif c in ("INCR", "INCRBY"):
                d = 1 if c == "INCR" else (_int(a[0]) if len(a) == 1 else None)
                v = 0 if cur is None else _int(cur[0])
                if d is None or v is None or not (-(2 ** 63) <= v + d < 2 ** 63):
                    errors[r["seq"]] = "not_integer"
                else:
                    strings[k] = (str(v + d), None if cur is None else cur[1])
            elif c == "EXPIRE" and cur is not None:
                n = _int(a[0]) if len(a) == 1 else None
                if n is not None:
                    if n > 0:
                        strings[k] = (cur[0], ts + n * 1_000_000)
                    else:
                        strings.pop(k)
            elif c == "PERSIST" and cur is not None:
                strings[k] = (cur[0], None)
            elif c == "GET":
                gets.append((k, cur is not None))
        else:
            if c == "SET" and not (len(a) == 1 or (len(a) == 3 and a[1].upper() == "EX"
                                                   and re.match(r"^[0-9]+$", a[2]) and int(a[2]) > 0)):
                errors[r["seq"]] = "syntax"
            if c == "HSET":
                scope["HSET"].add(k)
                if len(a) == 0 or len(a) % 2:
                    errors[r["seq"]] = "syntax"
                else:
                    for i in range(0, len(a), 2):
                        hashes[k][a[i]] = a[i + 1]
            elif c == "HDEL":
                for f in a:
                    hashes[k].pop(f, None)
            elif c == "LPUSH":
                scope["LPUSH"].add(k)
                for v in a:
                    lists[k].insert(0, v)
            elif c == "RPOP":
                if lists[k]:
                    lists[k].pop()
            elif c == "SADD":
                scope["SADD"].add(k)
                sets[k].update(a)
            elif c == "SREM":
                sets[k].difference_update(a)
            elif c in ("ZADD", "ZINCRBY"):
                scope["Z"].add(k)
                if len(a) != 2 or not NUM.match(a[0]):
                    errors[r["seq"]] = "not_number"
                elif c == "ZADD":
                    zsets[k][a[1]] = float(a[0])
                else:
                    zsets[k][a[1]] = zsets[k].get(a[1], 0.0) + float(a[0])
            elif c == "DEL":
                hashes.pop(k, None)
                lists.pop(k, None)
                sets.pop(k, None)
                zsets.pop(k, None)
    live = {k: v for k, v in strings.items() if v[1] is None or v[1] > END_US}
    return dict(strings=live, hashes=hashes, lists=lists, sets=sets, zsets=zsets, scope=scope,
                gets=gets, errors=errors)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, replay(load(data_dir))


def test_string_state(spark, case):
    data_dir, want = case
    got = spark_rows(kv.kv_aof_replay_strings(spark, data_dir))
    expected = sorted(
        ((db, key, v, None if e is None else datetime.fromtimestamp(e / 1e6, timezone.utc)
          .replace(tzinfo=None)) for (db, key), (v, e) in want["strings"].items()), key=repr)
    assert got == [tuple(norm(x) for x in r) for r in expected]


def test_counters_are_summed_like_a_replay(spark):
    """Counters that fail, overflow, expire or start from a text; commands are made up for the test."""
    top = str(2 ** 63 - 1)
    log = [("plain", "INCR", []), ("plain", "incrby", ["41"]), ("plain", "INCRBY", ["x"]),
           ("plain", "GET", []), ("set", "SET", ["+5"]), ("set", "INCRBY", ["-7"]),
           ("deleted", "SET", ["9"]), ("deleted", "DEL", []), ("deleted", "INCR", []),
           ("gone", "INCR", []), ("gone", "DEL", []), ("only_failed", "INCRBY", ["x"]),
           ("full", "SET", [top]), ("full", "INCR", []), ("full", "INCRBY", ["-1"]),
           ("text", "SET", ["a"]), ("text", "INCR", []), ("zero", "SET", ["007"]),
           ("expired", "SET", ["1", "EX", "1"]), ("expired", "INCR", []),
           ("expired", "PERSIST", []), ("brief", "INCR", []), ("brief", "EXPIRE", ["1"]),
           ("huge", "INCRBY", ["9" * 30]), ("huge", "INCR", [])]
    commands = spark.createDataFrame(
        [(i, datetime(2026, 2, 2, 0, 0, 0, i), "c", 0, cmd, key, args, None)
         for i, (key, cmd, args) in enumerate(log)],
        "seq bigint, ts timestamp, client string, db int, cmd string, key string, "
        "args array<string>, dur_us int")
    got = {r["key"]: (r["value"], r["expire_at"]) for r in kv.string_state(commands).collect()}
    assert got == {k: (v, None) for k, v in {
        "plain": "42", "set": "-2", "deleted": "1", "full": str(2 ** 63 - 2), "text": "a",
        "zero": "007", "expired": "2", "huge": "1"}.items()}


def test_aof_rewrite_replays_to_same_state(spark, case):
    data_dir, want = case
    rewritten = kv.kv_aof_rewrite(spark, data_dir).collect()
    state = {}
    for r in rewritten:
        a = r["args"]
        state[(r["db"], r["key"])] = (a[0], int(a[2]) * 1000 if len(a) == 3 else None)
    expect = {k: (v, None if e is None else (e // 1000) * 1000) for k, (v, e) in want["strings"].items()}
    assert state == expect


def test_hash_fields(spark, case):
    data_dir, want = case
    expected = sorted(((db, key, f, v) for (db, key), h in want["hashes"].items()
                       if (db, key) in want["scope"]["HSET"] for f, v in h.items()), key=repr)
    assert spark_rows(kv.kv_hash_replay(spark, data_dir)) == expected


def test_list_contents(spark, case):
    data_dir, want = case
    expected = sorted(((db, key, i, v) for (db, key), lst in want["lists"].items()
                       if (db, key) in want["scope"]["LPUSH"] for i, v in enumerate(lst)), key=repr)
    assert spark_rows(kv.kv_list_replay(spark, data_dir)) == expected


def test_set_members(spark, case):
    data_dir, want = case
    expected = sorted(((db, key, m) for (db, key), s in want["sets"].items()
                       if (db, key) in want["scope"]["SADD"] for m in s), key=repr)
    assert spark_rows(kv.kv_set_replay(spark, data_dir)) == expected


def test_leaderboards(spark, case):
    data_dir, want = case
    expected = []
    for (db, key), members in want["zsets"].items():
        ranked = sorted(members.items(), key=lambda kv_: (-kv_[1], kv_[0].encode()))[:100]
        expected += [(db, key, i + 1, m, norm(s, 6)) for i, (m, s) in enumerate(ranked)]
    got = spark_rows(kv.kv_leaderboard_replay(spark, data_dir), digits=6)
    assert got == sorted(expected, key=repr)


def test_cache_hit_ratio(spark, case):
    data_dir, want = case
    per = defaultdict(lambda: [0, 0])
    for (db, key), hit in want["gets"]:
        p = per[(db, key.split(":", 1)[0])]
        p[0] += 1
        p[1] += int(hit)
    expected = sorted(((db, ns, n, h, norm(h / n)) for (db, ns), (n, h) in per.items()), key=repr)
    assert spark_rows(kv.kv_cache_hit_ratio(spark, data_dir)) == expected


def test_error_commands(spark, case):
    data_dir, want = case
    got = {r["seq"]: r["reason"] for r in kv.kv_error_commands(spark, data_dir).collect()}
    assert got == want["errors"]


def test_hot_keys_approx_is_exact_superset(spark, case):
    data_dir, _ = case
    rows = load(data_dir)
    counts = defaultdict(int)
    for r in rows:
        if r["key"] is not None:
            counts[(r["db"], r["key"])] += 1
    n = sum(counts.values())
    got = {(r["db"], r["key"]): r["est_count"] for r in kv.kv_hot_keys_approx(spark, data_dir).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - counts[k]) <= 0.001 * n


def test_list_queue_rule_on_made_up_log(spark):
    # A made-up command log: pops on an empty list, a DEL in the middle.
    rows = [
        (1, 0, "RPOP", []), (2, 0, "LPUSH", ["a", "b"]), (3, 0, "rpop", []),
        (4, 0, "RPOP", []), (5, 0, "RPOP", []), (6, 0, "LPUSH", ["c"]), (7, 0, "DEL", []),
        (8, 0, "LPUSH", ["d", "e", "f"]), (9, 0, "RPOP", []),
    ]
    df = spark.createDataFrame(
        [(seq, datetime(2026, 2, 1, 0, 0, seq), "c", db, cmd, "queue:x", args, None)
         for seq, db, cmd, args in rows],
        "seq bigint, ts timestamp, client string, db int, cmd string, key string, "
        "args array<string>, dur_us int")
    got = sorted((r["pos"], r["value"]) for r in kv.list_contents(df).collect())
    assert got == [(0, "f"), (1, "e")]


def test_keys_alive_hourly(spark, case):
    data_dir, _ = case
    rows = load(data_dir)
    typed = {(r["db"], r["key"]) for r in rows if r["key"] is not None and r["c"] in TYPED}
    start = 1769907600000000  # 2026-02-01T01:00:00Z
    hours = [start + i * 3_600_000_000 for i in range(336)]
    strings = {}
    want = Counter()
    i = 0
    for h in hours:
        while i < len(rows) and rows[i]["ts_us"] < h:
            r = rows[i]
            i += 1
            k = (r["db"], r["key"])
            if r["key"] is None or k in typed:
                continue
            c, a, ts = r["c"], r["args"], r["ts_us"]
            cur = strings.get(k)
            if cur is not None and cur[1] is not None and cur[1] <= ts:
                strings.pop(k)
                cur = None
            if c == "SET":
                if len(a) == 1:
                    strings[k] = (a[0], None)
                elif len(a) == 3 and a[1].upper() == "EX" and re.match(r"^[0-9]+$", a[2]) and int(a[2]) > 0:
                    strings[k] = (a[0], ts + int(a[2]) * 1_000_000)
            elif c == "DEL":
                strings.pop(k, None)
            elif c in ("INCR", "INCRBY"):
                d = 1 if c == "INCR" else (_int(a[0]) if len(a) == 1 else None)
                v = 0 if cur is None else _int(cur[0])
                if d is not None and v is not None and -(2 ** 63) <= v + d < 2 ** 63:
                    strings[k] = (str(v + d), None if cur is None else cur[1])
            elif c == "EXPIRE" and cur is not None:
                n = _int(a[0]) if len(a) == 1 else None
                if n is not None:
                    if n > 0:
                        strings[k] = (cur[0], ts + n * 1_000_000)
                    else:
                        strings.pop(k)
            elif c == "PERSIST" and cur is not None:
                strings[k] = (cur[0], None)
        for (db, key), (_, exp) in strings.items():
            if exp is None or exp > h:
                want[(datetime.fromtimestamp(h / 1e6, timezone.utc).replace(tzinfo=None), db,
                      key.split(":", 1)[0])] += 1
    expected = sorted(((h, db, ns, n) for (h, db, ns), n in want.items()), key=repr)
    assert spark_rows(kv.kv_keys_alive_hourly(spark, data_dir)) == expected


def test_client_sessions(spark, case):
    data_dir, _ = case
    per_client = defaultdict(list)
    for r in load(data_dir):
        per_client[r["client"]].append(r)
    want = []
    for client, rs in per_client.items():
        sessions, prev = [], None
        for r in rs:
            if prev is None or r["ts_us"] - prev >= 30 * 60 * 1_000_000:
                sessions.append([])
            sessions[-1].append(r)
            prev = r["ts_us"]
        for s in sessions:
            keys = {(r["db"], r["key"]) for r in s if r["key"] is not None}
            want.append((client, s[0]["ts"].replace(tzinfo=None), s[-1]["ts"].replace(tzinfo=None),
                         len(s), len(keys)))
    assert spark_rows(kv.kv_client_sessions(spark, data_dir)) == sorted(want, key=repr)


def test_memory_estimate(spark, case):
    data_dir, want = case
    per = defaultdict(lambda: [0, 0, 0])
    b = lambda s: len(s.encode("utf-8"))

    def add(db, key, kind, payload, entries):
        p = per[(db, key.split(":", 1)[0], kind)]
        p[0] += 1
        p[1] += entries
        p[2] += payload + b(key) + 48

    for (db, key), (v, _) in want["strings"].items():
        add(db, key, "string", b(v), 1)
    for (db, key), h in want["hashes"].items():
        if (db, key) in want["scope"]["HSET"] and h:
            add(db, key, "hash", sum(b(f) + b(v) + 16 for f, v in h.items()), len(h))
    for (db, key), lst in want["lists"].items():
        if (db, key) in want["scope"]["LPUSH"] and lst:
            add(db, key, "list", sum(b(v) + 16 for v in lst), len(lst))
    for (db, key), s in want["sets"].items():
        if (db, key) in want["scope"]["SADD"] and s:
            add(db, key, "set", sum(b(m) + 16 for m in s), len(s))
    for (db, key), z in want["zsets"].items():
        if z:
            add(db, key, "zset", sum(b(m) + 24 for m in z), len(z))
    expected = sorted((db, ns, kind, n, e, by) for (db, ns, kind), (n, e, by) in per.items())
    assert spark_rows(kv.kv_memory_estimate(spark, data_dir)) == expected


def test_approximate_profiles(spark, case):
    data_dir, _ = case
    rows = load(data_dir)
    keys = defaultdict(set)
    cmds = defaultdict(int)
    for r in rows:
        if r["key"] is not None:
            d = r["ts"].date()
            keys[(d, r["db"])].add(r["key"])
            cmds[(d, r["db"])] += 1
    got = {(r["day"], r["db"]): (r["n_cmds"], r["est_keys"])
           for r in kv.kv_distinct_keys_approx(spark, data_dir).collect()}
    assert set(got) == set(keys)
    for k, ks in keys.items():
        assert got[k][0] == cmds[k]
        assert abs(got[k][1] - len(ks)) <= 0.03 * len(ks)
    durs = defaultdict(list)
    for r in rows:
        if r["dur_us"] is not None:
            durs[r["c"]].append(r["dur_us"])
    got = {r["cmd"]: r for r in kv.kv_latency_percentiles(spark, data_dir).collect()}
    assert set(got) == set(durs)
    for c, ds in durs.items():
        ds.sort()
        n = len(ds)
        assert got[c]["n_timed"] == n
        for q, name in ((0.5, "p50"), (0.99, "p99")):
            exact = -(-int(q * 100) * n // 100)
            ranks = [i + 1 for i, v in enumerate(ds) if v == got[c][name]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_state_and_log_writers(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    state = kv.write_string_state(spark, data_dir, str(tmp_path / "state"))
    assert spark_rows(state) == spark_rows(kv.kv_aof_replay_strings(spark, data_dir))
    log = kv.write_rewritten_log(spark, data_dir, str(tmp_path / "log"))
    assert log.count() == state.count()
