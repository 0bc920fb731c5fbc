"""Language of documents by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds its
letters' vectors by multiplication, each permuted by its place; a text's
vector is the sum (bundle) of its n-grams' vectors, and a language's prototype
the sum over its training texts.  A text gets the language whose prototype has
the greatest cosine with it.

Vectors have a fixed length, so the model is a few kilobytes per language
however many n-grams or documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import chunks
from tessera.llm.tables import read_table

DIMS = 1024
_GAP = 0  # stands for anything between words


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Lower-case code point of every code point that is a letter, else the gap."""
    codes = np.full(0x110000, _GAP, dtype=np.int64)
    for c in range(0x110000):
        if chr(c).isalpha():
            codes[c] = ord(chr(c).lower()[0])
    return codes


@lru_cache(maxsize=100_000)
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMS, dtype=np.int8) * 2 - 1


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """Bound vectors of trigrams packed into 63 bits."""
    bound = np.ones((len(grams), DIMS), dtype=np.int8)
    for place in range(3):
        letters, which = np.unique((grams >> (21 * place)) & 0x1FFFFF, return_inverse=True)
        bound *= np.stack([np.roll(letter_vector(int(c)), place) for c in letters])[which]
    return bound.astype(np.float32)


def bundle(texts: list[str], owners: np.ndarray, n: int) -> np.ndarray:
    """Sums (n x DIMS) of the trigram vectors of texts, added up by owner.

    Every text has a gap before and after it, so a single letter is a trigram too.
    """
    total = np.zeros((n, DIMS))
    points = np.frombuffer(("\0" + "\0\0".join(texts) + "\0").encode("utf-32-le", "replace"), dtype="<u4")
    codes = letter_codes()[points]
    owner = np.repeat(owners, [len(t) + 2 for t in texts])
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != _GAP) | (codes[:-1] != _GAP) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep], owner[keep]
    if len(codes) < 3:  # no letters
        return total
    grams = codes[:-2] | codes[1:-1] << 21 | codes[2:] << 42
    inside = (owner[:-2] == owner[2:]) & (codes[1:-1] != _GAP)
    which, distinct = pd.factorize(grams[inside])
    owner = owner[:-2][inside]
    for begin in range(0, len(distinct), 8192):
        part = (which >= begin) & (which < begin + 8192)
        vectors = gram_vectors(distinct[begin:begin + 8192])
        for first in range(0, n, 256):  # bounds the count matrix
            rows = part & (owner >= first) & (owner < first + 256) if n > 256 else part
            size = min(256, n - first)
            counts = np.bincount((owner[rows] - first) * len(vectors) + which[rows] - begin,
                                 minlength=size * len(vectors))
            total[first:first + size] += counts.reshape(size, -1).astype(np.float32) @ vectors
    return total


@dataclass
class LanguageModel:
    """Languages in ascending order and their unit prototypes (languages x DIMS)."""

    languages: list[str]
    prototypes: np.ndarray


def train(docs: DataFrame) -> LanguageModel:
    """Prototypes from all rows with a ``text`` and a ``lang``.

    Each task adds up its texts' vectors per language and Spark the tasks'
    sums; the driver gets one vector per language.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts = batch["text"].tolist()
            codes, names = pd.factorize(batch["lang"])
            for part in chunks(texts, 2_000_000):
                for name, vector in zip(names, bundle(texts[part], codes[part], len(names))):
                    sums[name] = sums.get(name, 0) + vector
        for name, vector in sums.items():
            yield pd.DataFrame({"lang": name, "dim": np.arange(DIMS), "value": vector})

    parts = (docs.select("text", "lang").filter("text is not null and lang is not null")
             .mapInPandas(add_up, "lang string, dim int, value double"))
    rows = (parts.groupBy("lang", "dim").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("dim", "value"))).alias("v"))
            .select("lang", "v.value").orderBy("lang").collect())
    sums = np.array([r["value"] for r in rows]).reshape(len(rows), DIMS)
    return LanguageModel([r["lang"] for r in rows],
                         sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (``text`` and others) with ``lang_pred`` and ``score`` for ``text``.

    ``score`` is the cosine with the prototype, not below 0.  A null text or
    one without letters gets ``und`` and 0, and so does any text if the model
    has no language.
    """
    schema = docs.drop("text", "lang_pred", "score").schema.add("lang_pred", "string").add("score", "double")
    names = np.array([*model.languages, "und"], dtype=object)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            for part in chunks(texts, 500_000):
                size = part.stop - part.start
                vectors = bundle(texts[part], np.arange(size), size)
                norms = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ model.prototypes.T / np.maximum(norms, 1e-9)[:, None]
                cosines = np.hstack((cosines, np.full((size, 1), -2.0)))
                best = np.where(norms > 0, cosines.argmax(axis=1), len(names) - 1)
                yield batch[part].drop(columns="text").assign(
                    lang_pred=names[best], score=cosines[np.arange(size), best].clip(0, 1))

    return docs.drop("lang_pred", "score").mapInPandas(run, schema)


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.filter(~held_out))
    return (with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
