"""Ratings of candidate indexes against plain counts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tessera.plans import index_advice

from test_documents import Store, canon, strict


def value_at(doc, path):
    for part in path.split("."):
        doc = doc.get(part) if isinstance(doc, dict) else None
    return doc


def rated(updates, documents):
    """(coll, path) -> (rank, n_ops, n_docs, share, n_with, n_values) from (coll, key, update) and (coll, document)."""
    paths = [(coll, key, {p for fields in body.values() for p in fields}) for coll, key, body in updates]
    rows = defaultdict(list)
    for coll, path in {(coll, p) for coll, _, named in paths for p in named}:
        served = [key for c, key, named in paths if c == coll and any(p == path or p.startswith(path + ".") for p in named)]
        values = [canon(v) for c, doc in documents if c == coll and (v := value_at(doc, path)) is not None]
        rows[coll].append((path, len(served), len(set(served)), len(served) / sum(c == coll for c, _, _ in paths),
                           len(values), len(set(values))))
    return {(coll, r[0]): (i, *r[1:]) for coll, found in rows.items()
            for i, r in enumerate(sorted(found, key=lambda r: (-r[1], -r[5], r[0].encode())), 1)}


def result(df):
    return {(r["coll"], r["path"]): (r["rank"], r["n_ops"], r["n_docs"], r["share"], r["n_with"], r["n_values"])
            for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_usage(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    store = Store(data_dir)
    updates = [(r["coll"], r["doc_key"], strict(r["body"])) for r in store.valid_ops().values() if r["op"] == "update"]
    want = rated(updates, [(k[0], doc) for k, (doc, _, _) in store.replay().items()])
    assert len(want) > 5 and result(index_advice.doc_index_usage(spark, data_dir)) == want


def test_nested_paths_and_kinds_of_values(spark, monkeypatch):
    # Made-up updates and documents.
    updates = [("c", "1", '{"$set": {"a.b": 1, "a.c": 2}}'), ("c", "1", '{"$inc": {"a": 1}, "$unset": {"a": 0}}'),
               ("c", "2", '{"$set": {"ab": 1, "x.y.z": 1}}'), ("c", "2", '{"$set": {}}'), ("d", "1", '{"$set": {"a": 1}}')]
    bodies = ['{"a": {"b": 1}}', '{"a": {"b": "1"}, "a.b": 7}', '{"a": {"b": 1.0}}', '{"a": {"b": [1]}}',
              '{"a": {"b": true}}', '{"a": null, "ab": {"k": 1, "l": 2}}', '{"ab": {"l": 2, "k": 1}}', '{"x": {"y": 3}}']
    ops = spark.createDataFrame([(*u[:2], "update", u[2]) for u in updates], "coll string, doc_key string, op string, body string")
    current = spark.createDataFrame([("c", b) for b in bodies], "coll string, body string")
    want = rated([(c, k, strict(b)) for c, k, b in updates], [("c", strict(b)) for b in bodies])
    for most in (index_advice.BROADCAST_PATHS, 0):  # paths sent to every machine, or joined
        monkeypatch.setattr(index_advice, "BROADCAST_PATHS", most)
        assert result(index_advice.index_usage(ops, current)) == want
