"""Documents as cells, masked and resharded, compared with the documents themselves."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest
from tessera.plans import document_exports as exports
from tessera.plans.documents import Sources

from test_documents import Store, canon, strict


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, Store(data_dir).replay()


def rebuilt(cells):
    """The JSON value that a document's (path, type, text, number) rows describe."""
    below = defaultdict(list)
    for path, *cell in cells:
        if path:
            parent, name = path.rsplit("/", 1)
            below[parent].append((name, path))
    own = {path: cell for path, *cell in cells}

    def value(path):
        kind, text, number = own[path]
        if kind == "object":
            return {n.replace("~1", "/").replace("~0", "~"): value(p) for n, p in below[path]}
        if kind == "array":
            return [value(p) for _, p in sorted(below[path], key=lambda c: int(c[0]))]
        return {"null": None, "boolean": text == "true", "number": number, "string": text}[kind]

    return value("")


def test_documents_can_be_rebuilt_from_cells(spark, case):
    data_dir, current = case
    cells = defaultdict(list)
    for r in exports.docs_to_cells(spark, data_dir).collect():
        cells[r["coll"], r["doc_key"]].append(tuple(r)[2:])
    assert set(cells) == set(current)
    for key, (doc, _, _) in current.items():
        assert canon(rebuilt(cells[key])) == canon(json.loads(json.dumps(doc), parse_int=float)), key


def test_masked_export(spark, case):
    data_dir, current = case
    users = {k[1]: doc for k, (doc, _, _) in current.items() if k[0] == "shop.users"}
    documents = Sources(spark, data_dir, "shop.users").current().cache()
    one = {r["user_key"]: strict(r["body"]) for r in exports.masked_users(documents, "one").collect()}
    again = {r["user_key"]: strict(r["body"]) for r in exports.masked_users(documents, "one").collect()}
    other = {r["user_key"]: strict(r["body"]) for r in exports.masked_users(documents, "other").collect()}
    assert set(one) == set(users) and one == again
    for field, same in (("email", lambda t: t.strip().lower()), ("name", lambda t: t)):
        pairs = set()
        for key, doc in users.items():
            if isinstance(doc.get(field), str):
                pairs.add((same(doc[field]), one[key][field]))
                assert other[key][field] != one[key][field]
            else:
                assert doc.get(field, "-") == one[key].get(field, "-")
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) > 5
    rest = lambda doc: canon({k: v for k, v in doc.items() if k not in ("email", "name")})
    assert all(rest(one[k]) == rest(users[k]) for k in users)


def check_chunks(rows, n):
    sizes = Counter(r["chunk_no"] for r in rows)
    assert all(abs(sizes[c] - len(rows) / n) < 1 for c in range(1, n + 1))
    ordered = sorted(rows, key=lambda r: (r["user_key"] is not None, (r["user_key"] or "").encode(), r["order_key"].encode()))
    assert [r["chunk_no"] for r in ordered] == sorted(r["chunk_no"] for r in rows)
    shard_of = {(r["chunk_no"], r["new_shard"]) for r in rows}
    per_shard = Counter(s for _, s in shard_of)
    assert len(shard_of) == len(sizes) and max(per_shard.values()) - min(per_shard.values()) <= 1
    return per_shard


def test_resharded_orders(spark, case):
    data_dir, current = case
    rows = exports.doc_reshard_orders(spark, data_dir).collect()
    want = {k[1]: doc["user"].get("$oid") if isinstance(doc.get("user"), dict) else None
            for k, (doc, _, _) in current.items() if k[0] == "shop.orders"}
    assert {r["order_key"]: r["user_key"] for r in rows} == want and len(rows) == len(want)
    store = Store(data_dir)
    assert set(check_chunks(rows, 24)) == {c["shard"] for c in store.chunks if c["shard"] is not None}
    for r in rows:
        assert r["moved"] == (store.owner("shop.orders", r["order_key"])[0] != r["new_shard"])


def test_resharding_splits_a_user_with_a_third_of_all_orders(spark, tmp_path):
    # Made-up orders and chunk map.
    users = [("u1" if i % 3 == 0 else f"u{i % 50}" if i % 7 else None) for i in range(900)]
    bodies = [json.dumps({"user": {"$oid": u}} if u else {}) for u in users]
    current = spark.createDataFrame([("shop.orders", f"o{i}", b) for i, b in enumerate(bodies)],
                                    "coll string, doc_key string, body string")
    chunks = spark.createDataFrame([(1, "shop.orders", None, "o5", "s1"), (2, "shop.orders", "o5", None, "s2")],
                                   "chunk_id long, coll string, min_key string, max_key string, shard string")
    plan = exports.reshard_orders(current, chunks, n_chunks=9)
    check_chunks(plan.collect(), 9)
    exports.write_resharded(current, plan, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/chunks").count() == 9
    assert spark.read.parquet(f"{tmp_path}/orders").filter("new_shard = 's1'").count() in (400, 500)
