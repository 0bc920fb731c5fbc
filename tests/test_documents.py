"""Document-store jobs against a plain sequential replay in Python."""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tessera.operators import ordered
from tessera.plans import documents as D
from tessera.sources.tables import read_table


def strict(text):
    def bad(_):
        raise ValueError
    try:
        return json.loads(text, parse_constant=bad)
    except Exception:
        return None


def canon(v):
    def fix(x):
        if isinstance(x, bool) or x is None or isinstance(x, str):
            return x
        if isinstance(x, float) and x.is_integer():
            return int(x)
        if isinstance(x, (int, float)):
            return x
        if isinstance(x, list):
            return [fix(y) for y in x]
        return {k: fix(y) for k, y in x.items()}
    return json.dumps(fix(v), sort_keys=True)


def _us(ts):
    return int(round(ts.replace(tzinfo=timezone.utc).timestamp() * 1e6)) if ts.tzinfo is None \
        else int(round(ts.timestamp() * 1e6))


class Store:
    """Plain replay of the export and change stream."""

    def __init__(self, data_dir):
        read = lambda t: pq.read_table(os.path.join(data_dir, f"{t}.parquet")).to_pylist()
        self.dump, self.chunks, self.oplog = read("doc_dump"), read("shard_chunks"), read("oplog")

    def owner(self, coll, key):
        """Most specific covering chunk: greatest lower bound, least upper bound, smallest id."""
        key_b = key.encode()
        found = [c for c in self.chunks
                 if c["coll"] == coll and (c["min_key"] is None or c["min_key"].encode() <= key_b)
                 and (c["max_key"] is None or key_b < c["max_key"].encode())]
        if not found:
            return None, None
        best = min(found, key=lambda c: (
            c["min_key"] is None, [-x for x in (c["min_key"] or "").encode()] + [1],
            c["max_key"] is None, (c["max_key"] or "").encode(), c["chunk_id"]))
        return best["shard"], best["chunk_id"]

    def loaded(self):
        best = {}
        for r in self.dump:
            doc = strict(r["body"])
            if not isinstance(doc, dict):
                continue
            owner, _ = self.owner(r["coll"], r["doc_key"])
            rank = (r["shard"] != owner, -_us(r["exported_at"]), r["shard"])
            k = (r["coll"], r["doc_key"])
            if k not in best or rank < best[k][0]:
                best[k] = (rank, r, r["shard"] == owner)
        return {k: (r, owned) for k, (_, r, owned) in best.items()}

    def valid_ops(self):
        ops = {}
        for r in self.oplog:
            if r["op"] not in ("insert", "update", "replace", "delete"):
                continue
            if r["coll"] is None or r["doc_key"] is None:
                continue
            if r["op"] != "delete":
                b = strict(r["body"])
                if not isinstance(b, dict):
                    continue
                if r["op"] == "update" and not all(
                        k in ("$set", "$unset", "$inc") and isinstance(v, dict) for k, v in b.items()):
                    continue
            ops[r["op_id"]] = r
        return ops

    def replay(self, until_us=None):
        state = {k: (strict(r["body"]), None, None) for k, (r, _) in self.loaded().items()}
        ops = sorted(self.valid_ops().values(), key=lambda r: (_us(r["ts"]), r["op_id"]))
        for r in ops:
            if until_us is not None and _us(r["ts"]) > until_us:
                break
            k = (r["coll"], r["doc_key"])
            cur = state.get(k)
            if r["op"] in ("insert", "replace"):
                new = strict(r["body"])
                if cur is None or canon(cur[0]) != canon(new):
                    state[k] = (new, r["op_id"], r["ts"])
            elif r["op"] == "delete":
                state.pop(k, None)
            elif cur is not None:
                new = update(cur[0], strict(r["body"]))
                if new is not None and canon(new) != canon(cur[0]):
                    state[k] = (new, r["op_id"], r["ts"])
        return state


def update(doc, upd):
    doc = json.loads(json.dumps(doc))
    num = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool)
    for op, fields in upd.items():
        for path, val in fields.items():
            parts = path.split(".")
            node = doc
            for p in parts[:-1]:
                if not isinstance(node, dict):
                    node = None
                    break
                if p not in node:
                    if op == "$unset":
                        node = None
                        break
                    node[p] = {}
                node = node[p]
            if op == "$unset":
                if isinstance(node, dict):
                    node.pop(parts[-1], None)
                continue
            if not isinstance(node, dict):
                return None
            if op == "$set":
                node[parts[-1]] = val
            else:
                cur = node.get(parts[-1], 0)
                if not num(val) or not num(cur):
                    return None
                node[parts[-1]] = cur + val
    return doc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, Store(data_dir)


def test_doc_dump_load(spark, case):
    data_dir, s = case
    got = {(r["coll"], r["doc_key"]): r for r in D.doc_dump_load(spark, data_dir).collect()}
    want = s.loaded()
    assert set(got) == set(want)
    for k, (r, owned) in want.items():
        g = got[k]
        assert (g["shard"], g["owned"], g["exported_at"]) == (r["shard"], owned,
                                                              r["exported_at"].replace(tzinfo=None))
        assert canon(strict(g["body"])) == canon(strict(r["body"]))


def test_oplog_ingest(spark, case):
    data_dir, s = case
    got = {r["op_id"] for r in D.oplog_ingest(spark, data_dir).collect()}
    assert got == set(s.valid_ops())


def test_oplog_apply_merge(spark, case):
    data_dir, s = case
    want = s.replay()
    got = {(r["coll"], r["doc_key"]): r for r in D.oplog_apply_merge(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, (doc, op_id, ts) in want.items():
        g = got[k]
        assert canon(strict(g["body"])) == canon(doc), k
        assert g["last_op_id"] == op_id
        assert g["updated_at"] == (None if ts is None else ts.replace(tzinfo=None))


def test_last_change_is_one_that_changed_the_document(spark):
    # Made-up documents and operations; each key ends with operations that may leave it equal.
    docs = spark.createDataFrame([("c", k, '{"a": 1, "b": true}') for k in "pqrstu"], "coll string, doc_key string, body string")
    ops = [("p", "replace", '{"b": true, "a": 1.0}'),                                          # equal to the export
           ("q", "replace", '{"a": 2}'), ("q", "update", '{"$set": {"a": 2}}'),                # update without effect
           ("r", "delete", None), ("r", "insert", '{"a": 1, "b": true}'),                      # gone and back
           ("s", "update", '{"$inc": {"a": 1}}'), ("s", "replace", '{"a": 2, "b": true}'), ("s", "replace", '{"a": 2, "b": true}'),
           ("t", "replace", '{"a": 1, "b": 1}'),                                               # true is not 1
           ("u", "update", '{"$inc": {"a": 0}}'), ("v", "insert", '{}'), ("v", "replace", '{}')]
    want = {"p": None, "q": 1, "r": 4, "s": 5, "t": 8, "u": None, "v": 10}
    rows = [(i, i, "c", *op) for i, op in enumerate(ops)]
    table = (spark.createDataFrame(rows + rows[5:8], "op_id long, s long, coll string, doc_key string, op string, body string")
             .selectExpr("op_id", "timestamp_seconds(s) as ts", "coll", "doc_key", "op", "body"))
    for rows_at_once in ("10000", "1"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
        try:
            got = {r["doc_key"]: r for r in D.merged_documents(docs, table).collect()}
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert {k: r["last_op_id"] for k, r in got.items()} == want
        assert {k: r["updated_at"] and r["updated_at"].second for k, r in got.items()} == want


def test_current_documents_with_and_without_busy_keys(spark, case, monkeypatch):
    data_dir, s = case
    want = {k: canon(doc) for k, (doc, _, _) in s.replay().items()}
    for most in (ordered.BUSY_ROWS, 2):  # with 2, many documents count as busy and are cut
        monkeypatch.setattr(ordered, "BUSY_ROWS", most)
        rows = D.Sources(spark, data_dir).current().collect()
        assert len(rows) == len(want)
        assert {(r["coll"], r["doc_key"]): canon(strict(r["body"])) for r in rows} == want


def made_up_changes(spark):
    """Made-up documents and operations, one of them redelivered; some rows lack a collection or key."""
    docs = spark.createDataFrame([("c", "p", '{"a": 1}'), ("c", "q", '{"a": 1}'), ("c", None, '{"a": 1}'), (None, "p", '{"a": 1}')],
                                 "coll string, doc_key string, body string")
    ops = [(1, "p", "update", '{"$inc": {"a": 1}}'), (1, "p", "update", '{"$inc": {"a": 1}}'), (2, "q", "delete", None),
           (3, "q", "update", '{"$set": {"a": 5}}'), (4, "r", "delete", None), (5, "r", "insert", '{}'), (6, None, "insert", '{}')]
    table = spark.createDataFrame([(i, i, "c", *op) for i, *op in ops],
                                  "op_id long, s long, coll string, doc_key string, op string, body string")
    return docs, table.withColumn("ts", F.timestamp_seconds("s")).drop("s")


def test_current_documents_move_bodies_once(spark, capsys):
    current = D.current_documents(*made_up_changes(spark))
    assert sorted(tuple(r) for r in current.collect()) == [("c", "p", '{"a":2}'), ("c", "r", "{}")]
    current.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    # The other one counts the rows of each key.
    assert plan.count("Exchange hashpartitioning") == 2 and "Window" not in plan


def test_histories_with_and_without_busy_keys(spark, case, monkeypatch):
    data_dir, _ = case
    found = []
    for most in (ordered.BUSY_ROWS, 2):  # with 2, many documents count as busy and are cut
        monkeypatch.setattr(ordered, "BUSY_ROWS", most)
        found.append(sorted(map(tuple, D.Sources(spark, data_dir).history().collect()), key=repr))
    assert found[0] == found[1]


def test_histories_move_once(spark, capsys):
    history = D.version_history(*made_up_changes(spark))
    at = datetime.fromtimestamp
    assert sorted((tuple(r)[1:] for r in history.collect()), key=repr) == sorted([
        ("p", None, "export", None, at(1), False, '{"a":1}'), ("p", 1, "update", at(1), None, False, '{"a":2}'),
        ("q", None, "export", None, at(2), False, '{"a":1}'), ("q", 2, "delete", at(2), None, True, None),
        ("r", 5, "insert", at(5), None, False, "{}")], key=repr)
    history.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1 and "Window" not in plan


def test_state_as_of_laws(spark, case):
    data_dir, s = case
    src = D.Sources(spark, data_dir)
    history = src.history().cache()
    early = {(r["coll"], r["doc_key"]): canon(strict(r["body"]))
             for r in D.state_at(history, "2000-01-01T00:00:00Z").collect()}
    loaded = {k: canon(strict(r["body"])) for k, (r, _) in s.loaded().items()}
    assert early == loaded
    mid = {(r["coll"], r["doc_key"]): canon(strict(r["body"]))
           for r in D.state_at(history, D.AS_OF).collect()}
    want = {k: canon(v[0]) for k, v in s.replay(_us(datetime(2026, 2, 8))).items()}
    assert mid == want
    assert D.change_diff(history, D.AS_OF, D.AS_OF).count() == 0
    assert {(r["coll"], r["doc_key"]): canon(strict(r["body"]))
            for r in D.doc_state_as_of(spark, data_dir).collect()} == want


def test_jobs_read_only_what_they_need(spark, case, capsys):
    data_dir, _ = case
    D.tag_counts_query(spark, data_dir).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert scans and all("EqualTo(coll,shop.users)" in line for line in scans)
    D.Sources(spark, data_dir, until=D.AS_OF).current().explain("formatted")
    assert "LessThanOrEqual(ts," in capsys.readouterr().out


def test_operations_are_chosen_before_copies_are_removed(spark, case, capsys):
    data_dir, s = case
    chosen = D.Sources(spark, data_dir).ops().filter("op = 'update' and coll = 'shop.users'")
    chosen.explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert scans and all("EqualTo(op,update)" in line and "EqualTo(coll,shop.users)" in line for line in scans)
    assert sorted(r["op_id"] for r in chosen.collect()) == sorted(
        i for i, r in s.valid_ops().items() if (r["op"], r["coll"]) == ("update", "shop.users"))


def test_chunks_of_keys_in_damaged_map(spark):
    """Overlapping, empty and missing ranges; bounds and keys are made up for the test."""
    chunks = spark.createDataFrame(
        [(1, "a", None, "f", "s1"), (2, "a", "f", "m", "s2"), (3, "a", "p", None, "s3"),
         (4, "a", "c", None, "s4"), (5, "b", None, None, "s5"), (6, "c", "k", "d", "s6"),
         (7, "a", None, "", "s7"), (8, "d", "x", None, "s8")],
        "chunk_id bigint, coll string, min_key string, max_key string, shard string")
    docs = spark.createDataFrame(
        [("a", k) for k in ("", "b", "c", "f", "l", "m", "o", "p", "z", "z")]
        + [("b", "q"), ("c", "e"), ("d", "a"), ("d", "x"), ("e", "a")], "coll string, doc_key string")
    got = {(r["coll"], r["doc_key"]): r["chunk_id"] for r in D.route(docs, chunks).collect()}
    assert got == {("a", ""): 1, ("a", "b"): 1, ("a", "c"): 4, ("a", "f"): 2, ("a", "l"): 2,
                   ("a", "m"): 4, ("a", "o"): 4, ("a", "p"): 3, ("a", "z"): 3, ("b", "q"): 5,
                   ("c", "e"): None, ("d", "a"): None, ("d", "x"): 8, ("e", "a"): None}


def test_version_history_chain(spark, case):
    data_dir, _ = case
    rows = D.doc_version_history(spark, data_dir).collect()
    chains = defaultdict(list)
    for r in rows:
        chains[(r["coll"], r["doc_key"])].append(r)
    for chain in chains.values():
        chain.sort(key=lambda r: (r["valid_from"] is not None, r["valid_from"] or 0, r["op_id"] or -1))
        for a, b in zip(chain, chain[1:]):
            assert a["valid_to"] == b["valid_from"]
        assert chain[-1]["valid_to"] is None
        for r in chain:
            assert (r["body"] is None) == r["deleted"]


def test_flatten_users(spark, case):
    data_dir, s = case
    got = {r["user_key"]: r for r in D.doc_flatten_users(spark, data_dir).collect()}
    users = {k[1]: v[0] for k, v in s.replay().items() if k[0] == "shop.users"}
    assert set(got) == set(users)
    for key, doc in users.items():
        g = got[key]
        email = doc.get("email")
        assert g["email"] == (email.strip().lower() if isinstance(email, str) else None)
        name = doc.get("name")
        assert g["name"] == (name.strip() if isinstance(name, str) else None)
        age = doc.get("age")
        if isinstance(age, bool):
            want_age = None
        elif isinstance(age, int):
            want_age = age
        elif isinstance(age, str) and re.fullmatch(r"[+-]?[0-9]+", age.strip()):
            want_age = int(age.strip())
        else:
            want_age = None
        assert g["age"] == want_age, (key, age)
        tags = doc.get("tags")
        assert g["n_tags"] == (len(tags) if isinstance(tags, list) else None)
        addr = doc.get("address") if isinstance(doc.get("address"), dict) else {}
        assert g["city"] == (addr.get("city") if isinstance(addr.get("city"), str) else None)


def test_order_items_unwind(spark, case):
    data_dir, s = case
    orders = {k[1]: v[0] for k, v in s.replay().items() if k[0] == "shop.orders"}
    want = {}
    for key, doc in orders.items():
        items = doc.get("items")
        if not isinstance(items, list):
            continue
        for i, it in enumerate(items):
            it = it if isinstance(it, dict) else {}
            price = it.get("price")
            if isinstance(price, dict) and set(price) == {"$numberDecimal"}:
                price = price["$numberDecimal"]
            if isinstance(price, bool):
                price = None
            elif isinstance(price, str):
                try:
                    price = float(price) if re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", price) else None
                except ValueError:
                    price = None
            elif not isinstance(price, (int, float)):
                price = None
            qty = it.get("qty")
            qty = qty if isinstance(qty, int) and not isinstance(qty, bool) else None
            sku = it.get("sku") if isinstance(it.get("sku"), str) else None
            want[(key, i)] = (sku, qty, None if price is None else round(float(price), 6))
    got = {(r["order_key"], r["pos"]): (r["sku"], r["qty"],
                                        None if r["price"] is None else round(r["price"], 6))
           for r in D.order_items_unwind(spark, data_dir).collect()}
    assert got == want


def test_text_index(spark, case):
    data_dir, s = case
    products = {k[1]: v[0] for k, v in s.replay().items() if k[0] == "shop.products"}
    want = {}
    for key, doc in products.items():
        for field in ("title", "description"):
            text = doc.get(field)
            if not isinstance(text, str):
                continue
            for tok in re.findall(r"[^\W_]+", text):
                t = tok.lower()
                tf, in_title = want.get((t, key), (0, False))
                want[(t, key)] = (tf + 1, in_title or field == "title")
    got = {(r["token"], r["doc_key"]): (r["tf"], r["in_title"])
           for r in D.doc_text_index(spark, data_dir).collect()}
    assert got == want


def test_user_orders_nested_unnests_to_matches(spark, case):
    data_dir, s = case
    current = s.replay()
    users = {k[1] for k in current if k[0] == "shop.users"}
    matched = set()
    for k, (doc, _, _) in current.items():
        if k[0] == "shop.orders":
            u = doc.get("user")
            if isinstance(u, dict) and isinstance(u.get("$oid"), str) and u["$oid"] in users:
                matched.add((u["$oid"], k[1]))
    rows = D.user_orders_nested(spark, data_dir).collect()
    assert {r["user_key"] for r in rows} == users
    unnested = [(r["user_key"], o["order_key"]) for r in rows for o in r["orders"]]
    assert len(unnested) == len(set(unnested))
    assert set(unnested) == matched
    for r in rows:
        keys = [o["order_key"] for o in r["orders"]]
        assert keys == sorted(keys) and r["n_orders"] == len(keys)


def test_chunk_split_points_within_error(spark, case):
    data_dir, s = case
    current = s.replay()
    per_chunk = defaultdict(list)
    for (coll, key) in current:
        _, chunk = s.owner(coll, key)
        per_chunk[chunk].append(key.encode())
    got = defaultdict(dict)
    for r in D.chunk_split_points(spark, data_dir).collect():
        got[r["chunk_id"]][r["k"]] = r["split_key"].encode()
    for chunk, keys in per_chunk.items():
        keys.sort()
        n = len(keys)
        if n < 4:
            assert chunk not in got
            continue
        for k in (1, 2, 3):
            exact = math.ceil(k * n / 4)
            rank = keys.index(got[chunk][k]) + 1
            assert abs(rank - exact) <= 0.01 * n + 1


def test_email_index_ignores_case_and_blanks(spark):
    # Made-up users whose addresses differ only in case and outer blanks.
    rows = [("shop.users", "u1", '{"email":" Ann@Example.COM "}', None, None),
            ("shop.users", "u2", '{"email":"ann@example.com"}', None, None),
            ("shop.users", "u3", '{"email":42}', None, None),
            ("shop.users", "u4", '{"email":"   "}', None, None)]
    current = spark.createDataFrame(
        rows, "coll string, doc_key string, body string, last_op_id bigint, updated_at timestamp")
    got = [(r["email"], list(r["user_keys"]), r["violation"]) for r in D.email_index(current).collect()]
    assert got == [("ann@example.com", ["u1", "u2"], True)]


def test_writers_round_trip(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    src = D.Sources(spark, data_dir)
    current = src.current()
    index = D.write_email_index(current, str(tmp_path / "email_index"))
    assert sorted(map(tuple, index.collect())) == sorted(map(tuple, D.email_index(current).collect()))
    state = D.state_at(src.history(), D.TTL_NOW)
    swept = D.write_swept_documents(state, str(tmp_path / "swept"))
    expired = {r["doc_key"] for r in D.expired_sessions(state).collect()}
    kept = {(r["coll"], r["doc_key"]) for r in swept.collect()}
    assert kept == {(r["coll"], r["doc_key"]) for r in state.collect()} - {
        ("shop.sessions", k) for k in expired}
    docs, quarantine = D.load_documents(src.dump, src.chunks)
    D.write_documents(docs, quarantine, str(tmp_path / "loaded"))
    assert spark.read.parquet(str(tmp_path / "loaded" / "documents")).count() == docs.count()


def test_version_history_rows(spark, case):
    data_dir, s = case
    history = defaultdict(list)
    state = {}
    for k, (r, _) in s.loaded().items():
        state[k] = strict(r["body"])
        history[k].append([None, "export", None, False, canon(state[k])])
    for r in sorted(s.valid_ops().values(), key=lambda r: (_us(r["ts"]), r["op_id"])):
        k = (r["coll"], r["doc_key"])
        cur = state.get(k)
        if r["op"] in ("insert", "replace"):
            state[k] = strict(r["body"])
        elif r["op"] == "delete":
            if cur is None:
                continue
            state.pop(k)
        else:
            new = None if cur is None else update(cur, strict(r["body"]))
            if new is None:
                continue
            state[k] = new
        ts = r["ts"].replace(tzinfo=None)
        history[k].append([r["op_id"], r["op"], ts, k not in state,
                           canon(state[k]) if k in state else None])
    want = []
    for (coll, key), rows in history.items():
        for i, (op_id, op, ts, deleted, body) in enumerate(rows):
            nxt = rows[i + 1][2] if i + 1 < len(rows) else None
            want.append((coll, key, op_id, op, ts, nxt, deleted, body))
    got = [(r["coll"], r["doc_key"], r["op_id"], r["op"], r["valid_from"], r["valid_to"],
            r["deleted"], None if r["body"] is None else canon(strict(r["body"])))
           for r in D.doc_version_history(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_orphan_documents(spark, case):
    data_dir, s = case
    copies = {}
    for r in s.dump:
        copies.setdefault((r["coll"], r["doc_key"], r["shard"]), r["body"])
    want = []
    for (coll, key, shard), body in copies.items():
        owner, _ = s.owner(coll, key)
        if shard == owner:
            continue
        other = copies.get((coll, key, owner))
        same = None
        if other is not None:
            a, b = strict(body), strict(other)
            ok_a = a is not None or body.strip() == "null"
            ok_b = b is not None or other.strip() == "null"
            if ok_a and ok_b:
                same = canon(a) == canon(b)
        want.append((coll, key, shard, owner, other is not None, same))
    got = sorted(tuple(r) for r in D.orphan_documents_query(spark, data_dir).collect())
    assert got == sorted(want)


def test_oplog_reports(spark, case):
    data_dir, s = case
    valid = s.valid_ops()
    per_doc = defaultdict(list)
    for r in valid.values():
        per_doc[(r["coll"], r["doc_key"])].append(r)
    want_hot = []
    by_coll = defaultdict(list)
    for (coll, key), rs in per_doc.items():
        by_coll[coll].append((-len(rs), key.encode(), key, len(rs), max(r["ts"] for r in rs)))
    for coll, xs in by_coll.items():
        for i, x in enumerate(sorted(xs)[:20]):
            want_hot.append((coll, i + 1, x[2], x[3], x[4].replace(tzinfo=None)))
    got_hot = sorted(tuple(r) for r in D.hot_documents_topk(spark, data_dir).collect())
    assert got_hot == sorted(want_hot)
    want_cap = []
    ops_by_coll = defaultdict(list)
    for r in valid.values():
        ops_by_coll[r["coll"]].append(r)
    for coll, rs in ops_by_coll.items():
        rs = sorted(rs, key=lambda r: (r["ts"], r["op_id"]), reverse=True)[:100]
        want_cap += [(coll, i + 1, r["op_id"], r["ts"].replace(tzinfo=None), r["doc_key"], r["op"])
                     for i, r in enumerate(rs)]
    got_cap = sorted(tuple(r) for r in D.capped_recent_ops(spark, data_dir).collect())
    assert got_cap == sorted(want_cap)
    mix = defaultdict(lambda: [set(), 0, set()])
    for r in s.oplog:
        k = (r["shard"], r["ts"].date(), r["op"])
        mix[k][0].add(r["op_id"])
        mix[k][1] += 1
        if r["op"] != "noop" and r["op_id"] not in valid:
            mix[k][2].add(r["op_id"])
    want_mix = sorted((sh, d, op, len(ids), n - len(ids), len(bad))
                      for (sh, d, op), (ids, n, bad) in mix.items())
    got_mix = sorted(tuple(r) for r in D.oplog_op_mix_daily(spark, data_dir).collect())
    assert got_mix == want_mix
    stock = defaultdict(lambda: [0, 0])
    for r in valid.values():
        if r["op"] == "update" and r["coll"] == "shop.products":
            inc = strict(r["body"]).get("$inc") or {}
            v = inc.get("stock")
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                k = (r["doc_key"], r["ts"].date())
                stock[k][0] += v
                stock[k][1] += 1
    want_stock = sorted((sku, d, int(n), c) for (sku, d), (n, c) in stock.items())
    assert sorted(tuple(r) for r in D.stock_ledger_daily(spark, data_dir).collect()) == want_stock


def test_current_document_reports(spark, case):
    data_dir, s = case
    current = {k: v[0] for k, v in s.replay().items()}
    users = {k[1]: d for k, d in current.items() if k[0] == "shop.users"}
    tags = defaultdict(set)
    for key, d in users.items():
        t = d.get("tags")
        if isinstance(t, list):
            for x in t:
                if isinstance(x, str):
                    tags[x].add(key)
    assert sorted(tuple(r) for r in D.tag_counts_query(spark, data_dir).collect()) == sorted(
        (t, len(us)) for t, us in tags.items())
    missing = set()
    keys = set(current)
    for (coll, key), d in current.items():
        if coll in ("shop.orders", "shop.sessions"):
            u = d.get("user")
            if isinstance(u, dict) and isinstance(u.get("$oid"), str) \
                    and ("shop.users", u["$oid"]) not in keys:
                missing.add((coll, key, "user", u["$oid"]))
        if coll == "shop.orders" and isinstance(d.get("items"), list):
            for it in d["items"]:
                sku = it.get("sku") if isinstance(it, dict) else None
                if isinstance(sku, str) and ("shop.products", sku) not in keys:
                    missing.add((coll, key, "items[].sku", sku))
        if coll == "shop.sessions" and isinstance(d.get("cart"), list):
            for sku in d["cart"]:
                if isinstance(sku, str) and ("shop.products", sku) not in keys:
                    missing.add((coll, key, "cart[]", sku))
    got = {tuple(r) for r in D.doc_reference_integrity(spark, data_dir).collect()}
    assert got == missing


def test_chunk_balance(spark, case):
    data_dir, s = case
    per_chunk = defaultdict(int)
    for coll, key in s.replay():
        per_chunk[s.owner(coll, key)[1]] += 1
    coll_docs, coll_chunks = defaultdict(int), defaultdict(int)
    for c in s.chunks:
        coll_docs[c["coll"]] += per_chunk[c["chunk_id"]]
        coll_chunks[c["coll"]] += 1
    want = []
    for c in s.chunks:
        n = per_chunk[c["chunk_id"]]
        total = coll_docs[c["coll"]]
        mean = total / coll_chunks[c["coll"]]
        want.append((c["chunk_id"], c["coll"], c["shard"], n, round(n / total if total else 0.0, 9),
                     n > 2 * mean))
    got = sorted((r["chunk_id"], r["coll"], r["shard"], r["n_docs"], round(r["share"], 9), r["jumbo"])
                 for r in D.chunk_balance_report(spark, data_dir).collect())
    assert got == sorted(want)


def _date(v):
    if isinstance(v, dict) and isinstance(v.get("$date"), str):
        try:
            t = datetime.fromisoformat(v["$date"].replace("Z", "+00:00"))
        except ValueError:
            return None
        return t.astimezone(timezone.utc).replace(tzinfo=None) if t.tzinfo else t
    return None


def test_sessions_cities_and_revenue(spark, case):
    data_dir, s = case
    now = datetime(2026, 2, 15)
    at_now = s.replay(_us(now))
    want_exp = []
    for (coll, key), (d, _, _) in at_now.items():
        if coll != "shop.sessions":
            continue
        exp = _date(d.get("expireAt"))
        if exp is not None and exp <= now:
            u = d.get("user")
            uk = u.get("$oid") if isinstance(u, dict) and isinstance(u.get("$oid"), str) else None
            want_exp.append((key, uk, exp, int((now - exp).total_seconds() // 1)))
    got_exp = sorted(tuple(r) for r in D.session_ttl_expiry(spark, data_dir).collect())
    assert got_exp == sorted(want_exp)

    current = {k: v[0] for k, v in s.replay().items()}
    groups = defaultdict(lambda: [0, [], defaultdict(int)])
    for (coll, key), d in current.items():
        if coll != "shop.users":
            continue
        addr = d.get("address") if isinstance(d.get("address"), dict) else {}
        city = addr.get("city") if isinstance(addr.get("city"), str) else None
        age = d.get("age")
        if isinstance(age, bool):
            age = None
        elif isinstance(age, str) and re.fullmatch(r"[+-]?[0-9]+", age.strip()):
            age = int(age.strip())
        elif not isinstance(age, int):
            age = None
        g = groups[city]
        g[0] += 1
        if age is not None:
            g[1].append(age)
        tags = d.get("tags")
        for t in set(x for x in (tags if isinstance(tags, list) else []) if isinstance(x, str)):
            g[2][t] += 1
    want_city = []
    for city, (n, ages, tags) in groups.items():
        top = min(tags, key=lambda t: (-tags[t], t.encode())) if tags else None
        want_city.append((city, n, round(sum(ages) / len(ages), 9) if ages else None, top))
    got_city = [(r["city"], r["n_users"], None if r["avg_age"] is None else round(r["avg_age"], 9),
                 r["top_tag"]) for r in D.users_by_city_query(spark, data_dir).collect()]
    assert sorted(got_city, key=repr) == sorted(want_city, key=repr)

    titles = {k[1]: d.get("title") if isinstance(d.get("title"), str) else None
              for k, d in current.items() if k[0] == "shop.products"}
    items = {(r["order_key"], r["pos"]): r for r in D.order_items_unwind(spark, data_dir).collect()}
    rev = defaultdict(lambda: [0, 0.0, set()])
    for (order, _), r in items.items():
        if r["sku"] is None or r["status"] == "cancelled":
            continue
        x = rev[r["sku"]]
        x[0] += r["qty"] or 0
        if r["qty"] is not None and r["price"] is not None:
            x[1] += r["qty"] * r["price"]
        x[2].add(order)
    want_rev = sorted((sku, titles.get(sku), u, round(v, 6), len(o)) for sku, (u, v, o) in rev.items())
    got_rev = sorted((r["sku"], r["title"], r["units"], round(r["revenue"], 6), r["n_orders"])
                     for r in D.order_revenue_by_sku(spark, data_dir).collect())
    assert got_rev == want_rev


def test_collection_growth(spark, case):
    data_dir, s = case
    present = {k: True for k in s.loaded()}
    count = defaultdict(int)
    for coll, _ in present:
        count[coll] += 1
    daily = defaultdict(lambda: [0, 0])
    state = {k: strict(r["body"]) for k, (r, _) in s.loaded().items()}
    for r in sorted(s.valid_ops().values(), key=lambda r: (_us(r["ts"]), r["op_id"])):
        k = (r["coll"], r["doc_key"])
        day = r["ts"].date()
        if r["op"] in ("insert", "replace"):
            if k not in state:
                daily[(k[0], day)][0] += 1
            state[k] = strict(r["body"])
        elif r["op"] == "delete" and k in state:
            state.pop(k)
            daily[(k[0], day)][1] += 1
    want = []
    for coll in {c for c, _ in daily}:
        n = count[coll]
        for day in sorted(d for c, d in daily if c == coll):
            c, d = daily[(coll, day)]
            n += c - d
            want.append((coll, day, c, d, n))
    got = sorted(tuple(r) for r in D.doc_collection_growth_daily(spark, data_dir).collect())
    assert got == sorted(want)


def test_change_diff_brute_force(spark, case):
    data_dir, s = case
    before = s.replay(_us(datetime(2026, 2, 5)))
    after = s.replay(_us(datetime(2026, 2, 10)))
    want = set()
    for k in set(before) | set(after):
        if k not in before:
            want.add((k[0], k[1], "inserted"))
        elif k not in after:
            want.add((k[0], k[1], "deleted"))
        elif canon(before[k][0]) != canon(after[k][0]):
            want.add((k[0], k[1], "updated"))
    got = {(r["coll"], r["doc_key"], r["change"]) for r in D.doc_change_diff(spark, data_dir).collect()}
    assert got == want


def test_shard_key_candidates(spark, case):
    data_dir, s = case
    current = {k: v[0] for k, v in s.replay().items()}
    fields = [("shop.users", "email", ["email"]), ("shop.users", "address.city", ["address", "city"]),
              ("shop.users", "age", ["age"]), ("shop.orders", "user", ["user"]),
              ("shop.orders", "status", ["status"]), ("shop.orders", "ts", ["ts"])]
    want = {}
    for coll, name, path in fields:
        values = defaultdict(int)
        for (c, _), d in current.items():
            if c != coll:
                continue
            v = d
            for p in path:
                v = v.get(p) if isinstance(v, dict) else None
            if isinstance(v, dict) and len(v) == 1 and next(iter(v)) in ("$oid", "$date") \
                    and isinstance(next(iter(v.values())), str):
                v = next(iter(v.values()))
            if v is None:
                continue
            values[canon(v)] += 1
        n = sum(values.values())
        want[(coll, name)] = (n, len(values), max(values.values()) / n if n else 0.0)
    for r in D.shard_key_candidates_query(spark, data_dir).collect():
        n, distinct, top = want[(r["coll"], r["field"])]
        assert r["n_with"] == n
        assert abs(r["distinct_est"] - distinct) <= 0.05 * max(distinct, 1)
        assert abs(r["top_share"] - top) <= 0.05 * max(top, 1e-9)


def test_schema_drift_on_made_up_rows(spark):
    # Made-up export and change stream: one new field by insert, one new type
    # and one new nested path by $set, and a $inc that drift ignores.
    docs = spark.createDataFrame(
        [("shop.users", "u1", '{"_id":"u1","age":30,"tags":["a"]}')],
        "coll string, doc_key string, body string")
    ts = datetime(2026, 2, 3, 10, 0)
    ops = spark.createDataFrame([
        (1, ts, "shop.users", "u2", "insert", '{"_id":"u2","age":31,"nick":"x"}'),
        (2, ts, "shop.users", "u1", "update", '{"$set":{"age":"31","address.geo":{"lat":1.5}}}'),
        (3, ts, "shop.users", "u1", "update", '{"$inc":{"visits":1}}'),
        (4, datetime(2026, 2, 4, 9, 0), "shop.users", "u1", "update", '{"$set":{"age":"32"}}'),
    ], "op_id bigint, ts timestamp, coll string, doc_key string, op string, body string")
    got = sorted((r["day"].isoformat(), r["path"], r["json_type"], r["n_ops"])
                 for r in D.schema_drift(docs, ops).collect())
    assert got == [("2026-02-03", "address.geo", "object", 1),
                   ("2026-02-03", "address.geo.lat", "number", 1),
                   ("2026-02-03", "age", "string", 1),
                   ("2026-02-03", "nick", "string", 1),
                   ("2026-02-04", "age", "string", 1)]
