"""Hard negatives against brute force over small tables (all vectors are made up)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tessera.llm import negatives
from tessera.llm.negatives import hard_negatives, strassen

COLUMNS = "vec_id long, label int, embedding array<float>, id int, anchor string"


def brute_force(rows, is_anchor, k_positive=5, k_negative=10):
    whole = {}
    for vec_id, label, vector in sorted((r for r in rows if None not in r), key=lambda r: r[:2]):
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            whole.setdefault(vec_id, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = []
    for anchor in filter(is_anchor, whole):
        label, vector = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in whole.items() if i != anchor)
        positives = [(i, -s) for s, i in scored if whole[i][0] == label][:k_positive]
        for positive, score in positives:
            inside = [(i, -s) for s, i in scored
                      if whole[i][0] != label and 30 * score <= 100 * -s <= 90 * score][:k_negative]
            found += [(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(inside, 1)]
    return sorted(found)


def made_up_vectors():
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(700):
        label = 0 if i % 3 == 0 else rng.randrange(1, 5)
        vector = [round(c + rng.gauss(0, 1), 1) for c in centres[rng.randrange(4)]]
        rows.append((i, label, vector[:rng.choice([20, 20, 20, 7])]))
    rows += [(i, r[1], r[2]) for i, r in enumerate(rows[:60], 1000)]  # ties
    rows += [(2000, 1, None), (2100, None, [1.0] * 20), (2200, 1, [None] * 20), (2300, 1, [float("nan")] * 20),
             (2400, 2, [float("inf")] * 3), (2500, 3, []), (2600, 77, [0.5] * 20), (2700, 4, [0.0] * 20),
             (None, 1, [1.0] * 20), (100, 1, rows[100][2]), (-300, 2, rows[5][2])]
    return rows


@pytest.mark.parametrize("tile", [50, 4096])
def test_equals_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE", tile)
    monkeypatch.setattr(negatives, "CELL_ANCHORS", 3 if tile == 50 else 16_384)
    rows = made_up_vectors()
    rows = [(i, label, v) for i, label, v in rows if i != 100 or label == 0]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS).repartition(5)
    got = sorted(map(tuple, hard_negatives(df.union(df.limit(50))).collect()))
    want = brute_force(rows, lambda i: i % 100 == 0)
    assert len(want) > 300 and got == want


def test_nothing_to_compare(spark):
    assert hard_negatives(spark.createDataFrame([], COLUMNS)).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0], 0, ""), (1, 2, [1.0], 0, "")], COLUMNS)
    assert hard_negatives(alone).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for rows, inner, columns in ((70, 64, 130), (33, 17, 65), (1, 64, 500), (101, 103, 107)):
        a = rng.integers(-2 ** 25, 2 ** 25, (rows, inner))
        b = rng.integers(-2 ** 25, 2 ** 25, (inner, columns))
        assert (strassen(a, b) == a @ b).all()
