"""Removal of long passages that already occurred, the first occurrence staying.

A byte goes if a ``LENGTH``-byte string that covers it also starts earlier: in
a document with a smaller id, or further left in the same one.  This is what
the array of longest previous factors says wherever it reaches ``LENGTH``, and
in suffix order an earlier occurrence is found at the nearest smaller position
among the neighbours.

A suffix array of a whole corpus has an entry per byte.  Here suffixes are
first dealt by an *anchor*: among the short grams inside a window of
``LENGTH`` bytes, the one with the least hash.  Equal windows have equal anchors
at equal places, and consecutive windows mostly share one, so a run of windows
with one anchor is one row.

1. Runs are ordered by (anchor, content, position).  A run that follows an
   equal one has that smaller position before it: all its windows are repeats.
2. The first run of each content may still repeat a part of another content
   with the same anchor, at the edges of passages.  Only these few runs are
   opened.  A window reaches further than its anchor by ``HALF`` bytes or more to
   the left or to the right, so it also shares this longer core with its equals:
   each run falls into two, which are compared in the same way.
3. What is still undecided is opened into single windows, ordered by content and
   position.

Tasks settle what repeats inside their own chunk of text themselves, so a
passage in a third of all documents sends a row per chunk, not per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import distinct_texts, each_copy, ids_are_unique, numbered
from tessera.llm.shingles import BYTE_CODES, inverse_powers, mix, powers
from tessera.llm.tables import read_table
from tessera.operators.iterate import materialize

LENGTH = 100
GRAM = 50
HALF = (LENGTH - GRAM) // 2
# Bytes of text hashed at a time; longer documents are taken in overlapping parts.
CHUNK = 2_000_000
_PLACE = np.uint64((1 << 22) - 1)
_REPEAT, _COMPARE = 1, 0
_MARKS = "doc_id long, start long, stop long, state int"
# ``place`` packs start, size and state: these rows are most of what is shuffled.
_RUNS = "anchor long, content long, doc_id long, place long"


class Chunk:
    """Parts of documents end to end, with what is needed to hash any range."""

    def __init__(self, parts: list[tuple[int, int, bytes]]):
        self.ids = np.array([p[0] for p in parts], dtype=np.int64)
        self.offsets = np.array([p[1] for p in parts], dtype=np.int64)
        sizes = np.array([len(p[2]) for p in parts], dtype=np.int64)
        self.begins = np.cumsum(sizes) - sizes
        self.part = np.repeat(np.arange(len(parts)), sizes)
        data = np.frombuffer(b"".join(p[2] for p in parts), dtype=np.uint8)
        self.size = len(data)
        self.sums = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(self.size), out=self.sums[1:])
        self.back = inverse_powers(self.size + 1)

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start]
                   ^ (stop - start).astype(np.uint64))

    def where(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document ids of positions, and what to add to get offsets in them."""
        part = self.part[at]
        return self.ids[part], self.offsets[part] - self.begins[part]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all windows inside one part, and the place of their anchors."""
        grams = np.arange(self.size - GRAM + 1)
        least = self.hashes(grams, grams + GRAM) & ~_PLACE | grams.astype(np.uint64)
        width = 1
        while 2 * width <= LENGTH - GRAM + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = LENGTH - GRAM + 1 - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        starts = np.flatnonzero(self.part[:self.size - LENGTH + 1] == self.part[LENGTH - 1:])
        return starts, (least[starts] & _PLACE).astype(np.int64)


def chunks_of(ids: pd.Series, texts: pd.Series) -> Iterator[Chunk]:
    held, size = [], 0
    for doc_id, text in zip(ids, texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        for offset in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
            part = data[offset:offset + CHUNK + LENGTH - 1]
            if held and size + len(part) > CHUNK + LENGTH:
                yield Chunk(held)
                held, size = [], 0
            held.append((doc_id, offset, part))
            size += len(part)
    if held:
        yield Chunk(held)


def first_of_each(*keys: np.ndarray) -> np.ndarray:
    """True where a row's keys differ from those of the row before."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def merged(doc_id: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pd.DataFrame:
    """Ranges (ordered, of one length or ascending ends) joined where they touch."""
    order = np.lexsort((start, doc_id))
    doc_id, start, stop = doc_id[order], start[order], stop[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (doc_id[1:] != doc_id[:-1]) | (start[1:] > stop[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(new) - 1) if len(new) else np.zeros(0, int)
    return pd.DataFrame({"doc_id": doc_id[new], "start": start[new], "stop": stop[last]})


def packed(start: np.ndarray, stop: np.ndarray, state: int) -> np.ndarray:
    return start << 32 | (stop - start) << 1 | state


def settled(anchor, content, doc_id, start, stop) -> pd.DataFrame:
    """Rows of ``_RUNS`` from what a chunk holds: first occurrences to compare,
    and its own repeats, which only pass through."""
    order = np.lexsort((start, doc_id, content, anchor))
    anchor, content, doc_id, start, stop = (x[order] for x in (anchor, content, doc_id, start, stop))
    new = first_of_each(anchor, content)
    own = merged(doc_id[~new], start[~new], stop[~new])
    spread = mix(own["doc_id"].to_numpy().view(np.uint64)).view(np.int64)
    return pd.DataFrame({
        "anchor": np.concatenate((anchor[new], spread)),
        "content": np.concatenate((content[new], np.zeros(len(own), np.int64))),
        "doc_id": np.concatenate((doc_id[new], own["doc_id"])),
        "place": np.concatenate((packed(start[new], stop[new], _COMPARE),
                                 packed(own["start"].to_numpy(), own["stop"].to_numpy(), _REPEAT)))})


def runs_by_core(chunk: Chunk, starts: np.ndarray, core: np.ndarray, size: int) -> pd.DataFrame:
    """One row for all neighbouring windows that share a core of ``size`` bytes."""
    new = first_of_each(core, chunk.part[starts])
    begin = starts[new]
    end = starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)] + LENGTH
    # Contents are told apart by 64 bits of their own besides these 40.
    anchor = (chunk.hashes(core[new], core[new] + size) >> np.uint64(24)).view(np.int64)
    doc_id, shift = chunk.where(begin)
    return settled(anchor, chunk.hashes(begin, end).view(np.int64), doc_id, begin + shift, end + shift)


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for chunk in chunks_of(batch["doc_id"], batch["text"]):
            yield runs_by_core(chunk, *chunk.anchors(), GRAM)


def _half_runs(parts: list[tuple[int, int, bytes]]) -> pd.DataFrame:
    chunk = Chunk(parts)
    starts, anchors = chunk.anchors()
    core = np.where(anchors - starts >= HALF, anchors - HALF, anchors)
    return runs_by_core(chunk, starts, core, GRAM + HALF)


def _single_windows(parts: list[tuple[int, int, bytes]]) -> pd.DataFrame:
    chunk = Chunk(parts)
    starts, anchors = chunk.anchors()
    ids, shift = chunk.where(starts)
    # Ordered by the whole window; part of its anchor's hash guards against clashes.
    guard = chunk.hashes(anchors, anchors + GRAM) >> np.uint64(40)
    return settled(chunk.hashes(starts, starts + LENGTH).view(np.int64), guard.view(np.int64),
                   ids, starts + shift, starts + shift + LENGTH)


def _split(batches: Iterator[pd.DataFrame],
           split: Callable[[list[tuple[int, int, bytes]]], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What ``split`` makes of opened runs."""
    for batch in batches:
        parts, size = [], 0
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
            data = text.encode("utf-8", "surrogatepass")
            for run in runs:
                parts.append((doc_id, run["start"], data[run["start"]:run["stop"]]))
                size += run["stop"] - run["start"]
                if size > CHUNK:
                    yield split(parts)
                    parts, size = [], 0
        if parts:
            yield split(parts)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats (state 1) and runs to open (state 2) from rows in order.

    Between batches only the last row and the one first run of its anchor,
    which opens if another content follows, are remembered.
    """
    before, alone = None, None
    for batch in batches:
        place = batch["place"].to_numpy()
        start = place >> 32
        batch = batch.assign(start=start, stop=start + (place >> 1 & 0x7FFFFFFF), state=place & 1)
        known = batch[batch["state"] == _REPEAT]
        if len(known):
            yield known[["doc_id", "start", "stop", "state"]]
        rows = batch[batch["state"] == _COMPARE]
        if not len(rows):
            continue
        anchor, content = rows["anchor"].to_numpy(), rows["content"].to_numpy()
        new_anchor, new = first_of_each(anchor), first_of_each(anchor, content)
        goes_on = before is not None and before[0] == anchor[0]
        if goes_on:
            new_anchor[0] = False
            new[0] = before[1] != content[0]
        group = np.cumsum(new_anchor)  # 0: the anchor of the batch before
        contents = np.bincount(group[new], minlength=group[-1] + 1)
        if goes_on:
            contents[0] += 1
        opened = new & (contents[group] > 1)
        state = np.where(new, np.where(opened, 2, 0), _REPEAT)
        found = rows[["doc_id", "start", "stop"]].assign(state=state)
        if alone is not None and goes_on and contents[0] > 1:
            yield alone
        only = contents[group[-1]] == 1
        if not (only and group[-1] == 0):
            alone = found[new & (group == group[-1])].assign(state=2) if only else None
        before = (anchor[-1], content[-1])
        found = found[state > 0]
        if len(found):
            yield found


def _compared(rows: DataFrame) -> DataFrame:
    order = ["anchor", "content", "doc_id", "place"]
    return rows.repartition("anchor").sortWithinPartitions(*order).mapInPandas(_compare, _MARKS)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, repeats in zip(batch["text"], batch["repeats"]):
            data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
            if repeats is None or not len(repeats):
                out.append((len(data), 0, 0, data))
                continue
            change = np.zeros(len(data) + 1, dtype=np.int64)
            start = repeats >> 32
            np.add.at(change, start, 1)
            np.add.at(change, start + (repeats & 0xFFFFFFFF), -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
            out.append((len(data), int(gone.sum()), spans, kept))
        columns = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        yield columns.assign(doc_id=batch["doc_id"].to_numpy())


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): texts without repeated passages.

    ``kept`` holds the remaining bytes; a cut may fall inside a character.
    Null texts count as empty; texts under ``LENGTH`` bytes have no repeats.
    Other columns are not read.  Rows that share a doc_id are documents of their
    own, ordered by a digest of their texts; rows without one come last.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if ids_are_unique(docs):
        return _without_repeats(docs)
    rows = numbered(docs)
    found = each_copy(_without_repeats(distinct_texts(docs, rows)), rows)
    # Of equal rows the first has all that stays: the others repeat it from end to end.
    again = (F.col("_copy") > 1) & (F.col("n_bytes") >= LENGTH)
    return found.select(
        "doc_id", "n_bytes", F.when(again, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(again, 1).otherwise(F.col("n_spans")).alias("n_spans"),
        F.when(again, F.lit(b"")).otherwise(F.col("kept")).alias("kept"))


def _without_repeats(texts: DataFrame) -> DataFrame:
    """:func:`without_repeats` for unique ids."""
    # All later passes over the texts reuse this shuffle.
    dealt = texts.repartition("doc_id")
    ranges = F.collect_list(F.struct("start", "stop"))

    def opened(marks: DataFrame, split: Callable) -> DataFrame:
        runs = marks.filter("state = 2").groupBy("doc_id").agg(ranges.alias("runs"))
        return _compared(dealt.join(runs, "doc_id").mapInPandas(partial(_split, split=split), _RUNS))

    first = materialize(_compared(texts.mapInPandas(_runs, _RUNS)))
    halves = opened(first, _half_runs)
    single = opened(halves, _single_windows)
    repeats = (first.unionByName(halves).unionByName(single).filter(f"state = {_REPEAT}")
               .groupBy("doc_id")
               .agg(F.collect_list(F.shiftleft("start", 32) + F.col("stop") - F.col("start")).alias("repeats")))
    return (dealt.join(repeats, "doc_id", "left")
            .mapInPandas(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, by size and digest."""
    return (without_repeats(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
