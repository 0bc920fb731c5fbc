"""Word shingle sets of whole texts as 64-bit hashes, computed a batch at a time.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
All texts of a batch are laid end to end in one byte array and hashed with
array operations, so no Python code runs per word.  A text with fewer words
than a shingle holds is one shingle of all its words; a text without words (or
a null) has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(n: int) -> np.ndarray:
    """``_BASE ** 0 .. n-1`` modulo 2**64."""
    out = np.full(n, _BASE, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def inverse_powers(n: int) -> np.ndarray:
    out = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words of each text), in reading order."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    codes = BYTE_CODES[_LOWER[data]]
    codes[space] = 0
    # A word's polynomial hash is a difference of running sums, shifted to offset 0.
    sums = np.cumsum(codes * powers(len(data)), dtype=np.uint64)
    edge = np.diff(np.concatenate(([True], space)).astype(np.int8))
    begin, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
    hashes = (sums[end - 1] - before) * inverse_powers(len(data))[begin]
    stops = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.concatenate(([0], np.searchsorted(begin, stops))))
    return mix(hashes ^ (end - begin).astype(np.uint64)), counts


def shingle_sets(texts: Sequence[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, end to end, and set sizes."""
    words, counts = word_hashes(texts)
    n_texts = len(texts)
    owner = np.repeat(np.arange(n_texts), counts)
    starts = np.cumsum(counts) - counts
    rank = np.arange(len(words)) - starts[owner]
    short = counts < size
    # Windows start at every word with enough words after it; a short text has
    # one window, at its first word, over all it has.
    at = np.flatnonzero(np.where(short[owner], rank == 0, rank <= counts[owner] - size))
    left = counts[owner[at]] - rank[at]
    value = np.zeros(len(at), dtype=np.uint64)
    for i in range(size):
        has = left > i
        nxt = words[np.minimum(at + i, max(len(words) - 1, 0))] if len(words) else words
        value = np.where(has, mix(value * np.uint64(3) + nxt + np.uint64(i + 1)), value)
    owner = owner[at]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    keep = np.ones(len(value), dtype=bool)
    keep[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[keep], np.bincount(owner[keep], minlength=n_texts)


def chunks(texts: Sequence[bytes], max_bytes: int = 2 << 20) -> Iterator[slice]:
    """Consecutive slices of about ``max_bytes``, to bound the arrays' memory.

    A longer text forms a slice of its own: memory follows the longest text.
    """
    begin = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > max_bytes:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(t) + 1
    if begin < len(texts):
        yield slice(begin, len(texts))
