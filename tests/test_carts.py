"""Carts against stock, compared with plain counts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tessera.plans import carts

from test_documents import Store
from test_kv import load


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cart_stock_check(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    current = Store(data_dir).replay()
    held = defaultdict(lambda: [0, 0])
    sets = defaultdict(set)
    for r in load(data_dir):  # in order of time
        key = (r["db"], r["key"])
        if r["key"] is None or not r["key"].startswith("cart:"):
            continue
        if r["c"] == "SADD":
            sets[key] |= set(r["args"])
        elif r["c"] == "SREM":
            sets[key] -= set(r["args"])
        elif r["c"] == "DEL":
            sets[key] = set()
    for members in sets.values():
        for sku in members:
            held[sku][0] += 1
    for (coll, _), (doc, _, _) in current.items():
        if coll == "shop.sessions" and isinstance(doc.get("cart"), list):
            for sku in {s for s in doc["cart"] if isinstance(s, str)}:
                held[sku][1] += 1
    want = {}
    for sku, (cache, sessions) in held.items():
        doc = current.get(("shop.products", sku), (None,))[0]
        title = doc.get("title") if doc and isinstance(doc.get("title"), str) else None
        stock = doc.get("stock") if doc and type(doc.get("stock")) is int else None
        want[sku] = (title, doc is not None, cache, sessions, stock, None if stock is None else cache + sessions > stock)
    got = {r["sku"]: tuple(r)[1:] for r in carts.cart_stock_check(spark, data_dir).collect()}
    assert any(w[2] and w[3] for w in want.values()) and got == want


def test_cart_counts_once_per_product(spark):
    # Made-up carts: repeated and unusable items, an unknown product, names in other case.
    sets = spark.createDataFrame([(0, "cart:1", "a"), (1, "cart:1", "a"), (0, "Cart:2", "a"), (0, "wish:1", "a")],
                                 "db int, key string, member string")
    current = spark.createDataFrame(
        [("shop.sessions", "s1", '{"cart": ["a", "a", 5, null, "b"]}'), ("shop.sessions", "s2", '{"cart": "a"}'),
         ("shop.products", "a", '{"title": "A", "stock": 2}'), ("shop.products", "c", '{"stock": 0}')],
        "coll string, doc_key string, body string")
    assert sorted(tuple(r) for r in carts.cart_stock(sets, current).collect()) \
        == [("a", "A", True, 2, 1, 2, True), ("b", None, False, 0, 1, None, None)]
