"""Duplicate removal against brute force on small tables with odd rows (all made up)."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tessera.llm.embeddings import near_duplicate_vectors
from tessera.llm.minhash import near_duplicates, without_near_duplicates
from tessera.llm.repeats import LENGTH, without_repeats


def closure(ids, linked):
    """Smallest id reachable from each id."""
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def made_up_texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [None, "", " \n\t", "one", "one", "One  two", "one two three", "ONE TWO\u00a0THREE"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([20, 90, 300]))
        texts += [" ".join(words)] * 2
        for edits in (1, 2, 4, 8):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts.append(" ".join(rng.choices(vocabulary, k=60_000)))
    return texts


def word_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i * 3, t, "k", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, id string, group int").repartition(5)
    for words, percent in ((3, 85), (5, 80)):
        sets = {i * 3: word_set(t, words) for i, t in enumerate(texts)}
        linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
                  and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        name = closure(sets, linked)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
               for r in near_duplicates(docs, words, percent).collect()}
        assert got == {i: (len(s), name[i], name[i] == i) for i, s in sets.items()}


def test_near_duplicates_without_ids(spark):
    near = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    big = 2**60 + 1  # no float holds it
    rows = [(None, near), (big, near), (big + 2, near), (big + 4, near + " end"), (None, "alone here"),
            (None, "twice here"), (None, "twice here"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(None, big, False), (big, big, True), (big + 2, big, False), (big + 4, big, False),
                          (None, None, True), (None, None, True), (None, None, False),
                          (None, None, True), (None, None, True)], key=repr)


def test_one_row_of_near_copies_stays(spark):
    a, b = "one two three four five six", "red green blue black white grey"
    rows = [(3, b, "x"), (5, a, "x"), (5, b, "x"), (7, "same row", "y"), (7, "same row", "y"),
            (8, "", "z"), (8, "", "z"), (None, a, "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)
    got = sorted(map(tuple, without_near_duplicates(docs).collect()), key=repr)
    assert got == sorted([rows[i] for i in (0, 1, 3, 5, 6, 8)], key=repr)
    assert {r["doc_id"] for r in without_near_duplicates(docs.filter("id = 'x' and doc_id = 3")).collect()} == {3}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] + [1.0] * 15, 1), ([], 1)]
    for label in (1, 2, None):
        for _ in range(12):
            base = rng.standard_normal(16)
            rows += [(base.tolist(), label)] * 2 + [((base * 3).tolist(), label)]
            for noise in (0.05, 0.15, 0.2, 0.25, 0.4):
                rows.append(((base + noise * rng.standard_normal(16)).tolist(), label))
    centre = rng.standard_normal(16)  # more near copies than a block holds
    rows += [((centre + 0.1 * rng.standard_normal(16)).tolist(), 3) for _ in range(1200)]
    vectors = spark.createDataFrame([(i, v, c, "x") for i, (v, c) in enumerate(rows)],
                                    "vec_id long, embedding array<double>, label int, id string")
    usable = [i for i, (v, c) in enumerate(rows)
              if v and c is not None and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([np.array(rows[i][0]) / np.linalg.norm(rows[i][0]) for i in usable])
    labels = np.array([rows[i][1] for i in usable])
    close = (units @ units.T >= 0.98) & np.equal.outer(labels, labels) & ~np.eye(len(usable), dtype=bool)
    n_links = dict(zip(usable, close.sum(axis=1).tolist()))
    name = closure(range(len(rows)), [(usable[a], usable[b]) for a, b in np.argwhere(close)])
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in near_duplicate_vectors(vectors).collect()}
    assert got == {i: (n_links.get(i, 0), name[i], name[i] == i) for i in range(len(rows))}
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_repeats_equal_brute_force(spark):
    rng = random.Random(8)
    passages = ["".join(rng.choices("abcdé \n", k=n)) for n in (60, 99, 100, 101, 180, 400)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 200]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("xyzé ", k=70))
                 for _ in range(rng.randrange(1, 7))]
        texts.append("".join(parts))
    texts += texts[-5:]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, start int").repartition(4)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            window = data[at:at + LENGTH]
            if window in seen:
                gone[at:at + LENGTH] = b"\1" * LENGTH
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).digest())
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).digest())
           for r in without_repeats(docs).collect()}
    assert got == want
    assert without_repeats(docs.limit(0)).count() == 0


def test_repeats_in_rows_with_one_id_or_none(spark):
    rng = random.Random(4)
    a, b, c = ("".join(rng.choices("abcdefgh ", k=n)) for n in (150, 300, 120))
    rows = [(1, a), (1, a), (2, b), (2, c + a), (3, "short"), (3, "short"), (None, c), (None, "new" * 20), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]).decode())
                  for r in without_repeats(docs).collect()), key=repr)
    assert got == sorted([(1, 150, 0, 0, a), (1, 150, 150, 1, ""), (2, 300, 0, 0, b), (2, 270, 150, 1, c),
                          (3, 5, 0, 0, "short"), (3, 5, 0, 0, "short"), (None, 120, 120, 1, ""),
                          (None, 60, 0, 0, "new" * 20), (None, 0, 0, 0, "")], key=repr)
