"""Prices in force and status changes of orders against a plain replay of the change stream."""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tessera.plans import order_history

from test_documents import Store, _us, strict, update

START = -10 ** 18


def versions(store, coll):
    """Each key's versions in order: (time in microseconds, op_id, document or None)."""
    found = {k[1]: [(START, -1, strict(r["body"]))] for k, (r, _) in store.loaded().items() if k[0] == coll}
    for r in sorted(store.valid_ops().values(), key=lambda r: (_us(r["ts"]), r["op_id"])):
        if r["coll"] != coll:
            continue
        chain = found.setdefault(r["doc_key"], [])
        last = chain[-1][2] if chain else None
        if r["op"] in ("insert", "replace"):
            new = strict(r["body"])
        elif last is None:
            continue
        else:
            new = None if r["op"] == "delete" else update(last, strict(r["body"]))
            if new is None and r["op"] == "update":
                continue
        chain.append((_us(r["ts"]), r["op_id"], new))
    return {key: chain for key, chain in found.items() if chain}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, Store(data_dir)


def price(value):
    if isinstance(value, dict):
        value = value.get("$numberDecimal") if isinstance(value.get("$numberDecimal"), str) else None
    if isinstance(value, str):
        return float(value) if re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", value) else None
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def order_time(doc):
    text = doc.get("ts", {}).get("$date") if isinstance(doc.get("ts"), dict) else None
    if not isinstance(text, str) or not re.match(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d", text):
        return None
    try:
        t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return _us(t if t.tzinfo else t.replace(tzinfo=timezone.utc))


def test_price_as_of(spark, case):
    data_dir, store = case
    products, want = versions(store, "shop.products"), {}
    for key, chain in versions(store, "shop.orders").items():
        doc = chain[-1][2]
        if doc is None or not isinstance(doc.get("items"), list):
            continue
        for pos, item in enumerate(doc["items"]):
            if not isinstance(item, dict) or not isinstance(item.get("sku"), str):
                continue
            at, listed = order_time(doc), None
            if at is not None:
                past = [v for v in products.get(item["sku"], []) if v[0] <= at]
                listed = price(past[-1][2].get("price")) if past and past[-1][2] is not None else None
            want[key, pos] = (item["sku"], at, price(item.get("price")), listed)
    got = {(r["order_key"], r["pos"]): r for r in order_history.order_price_as_of(spark, data_dir).collect()}
    assert set(got) == set(want)
    assert len({w[3] for w in want.values()}) > 10
    for k, (sku, at, paid, listed) in want.items():
        r = got[k]
        assert (r["sku"], None if r["order_ts"] is None else _us(r["order_ts"]), r["price"], r["list_price"]) \
            == (sku, at, paid, listed), k
        assert r["ratio"] == (None if paid is None or not listed else pytest.approx(paid / listed))


def moves(chains):
    """(from, to, deleted) -> lengths of the stays before it in seconds, None if unknown."""
    found = defaultdict(list)
    for chain in chains.values():
        stay = None  # (status, start)
        for ts, _, doc in chain:
            status = doc.get("status") if doc and isinstance(doc.get("status"), str) else None
            if stay and doc is not None and stay[0] == status:
                continue
            if stay:
                found[stay[0], status, doc is None].append(None if stay[1] == START else (ts - stay[1]) / 1e6)
            stay = None if doc is None else (status, ts)
    return found


def transition_rows(df):
    return {(r["from_status"], r["to_status"], r["deleted"]): (r["n_moves"], r["n_timed"], r["median_s"], r["max_s"])
            for r in df.collect()}


def expected_rows(found):
    want = {}
    for move, lengths in found.items():
        timed = sorted(x for x in lengths if x is not None)
        want[move] = (len(lengths), len(timed), timed[math.ceil(len(timed) / 2) - 1] if timed else None,
                      timed[-1] if timed else None)
    return want


def test_status_transitions(spark, case):
    data_dir, store = case
    assert transition_rows(order_history.order_status_transitions(spark, data_dir)) \
        == expected_rows(moves(versions(store, "shop.orders")))


def test_status_transitions_of_a_busy_order(spark):
    # Made-up versions: one order changes its status over days, another is deleted and comes back.
    begin = datetime(2026, 2, 1)
    rows = [("a", None, None, False, "new")]
    rows += [("a", i, begin + timedelta(minutes=7 * i), False, "new" if i % 3 else None) for i in range(1, 700)]
    rows += [("b", 1000, begin, False, "new"), ("b", 1001, begin, True, None), ("b", 1002, begin, False, "new"),
             ("b", 1003, begin + timedelta(days=400), False, "sent"), ("c", 1004, begin, False, "new")]
    history = spark.createDataFrame(
        [(k, op, ts, gone, None if gone else json.dumps({"status": status})) for k, op, ts, gone, status in rows],
        "doc_key string, op_id long, valid_from timestamp_ntz, deleted boolean, body string")
    history = history.selectExpr("doc_key", "op_id", "cast(valid_from as timestamp) valid_from", "deleted", "body")
    chains = defaultdict(list)
    for k, op, ts, gone, status in rows:
        chains[k].append((START if ts is None else _us(ts), op, None if gone else {"status": status}))
    assert transition_rows(order_history.status_transitions(history)) == expected_rows(moves(chains))
