"""Quality of documents judged by rules that vote, with learned trust in each.

Every rule looks at one property of a text and votes *good*, *bad* or abstains.
No labels are needed: expectation-maximisation over the counts of vote patterns
estimates how often each rule votes each way on good and on bad documents, and
the posterior probability of being good replaces the demand that a document
pass every rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import free_names, read_table
from tessera.operators.iterate import materialize

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_digits", "n_sentences", "n_capitals", "n_letter_words"]


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``MEASURES`` for one whole text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        seen, twice = set(), set()
        for w in windows:
            (twice if w in seen else seen).add(w)
        covered_to = 0
        for i, w in enumerate(windows):
            if w in twice:
                repeated += i + 3 - max(i, covered_to)
                covered_to = i + 3
    return (len(words), len(text) - sum(text.count(c) for c in SPACES),
            sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), repeated, len(lines),
            sum(text.count(c) for c in "0123456789"), sum(text.count(c) for c in ".!?"),
            sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")), sum(map(str.isalpha, text.split())))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=MEASURES)


def vote(value: Column, good_upto: float, bad_from: float) -> Column:
    """1 (good) up to one bound, -1 (bad) from another, 0 between or if undefined."""
    return (F.when(value <= good_upto, 1).when(value >= bad_from, -1).otherwise(0)).cast("int")


def votes(m: Column) -> dict[str, Column]:
    """The rules, over the struct of measures ``m``."""
    words = F.nullif(m["n_words"], F.lit(0))
    lines = F.nullif(m["n_lines"], F.lit(0))
    chars = F.nullif(m["word_chars"], F.lit(0))
    length = m["word_chars"] / words
    return {
        "word_length": vote(F.abs(length - 6), 2.5, 5),
        "symbols": vote(m["n_symbols"] / words, 0.02, 0.1),
        "repeated_lines": vote(m["n_dup_lines"] / lines, 0.1, 0.3),
        "repeated_words": vote(m["n_repeat_words"] / words, 0.15, 0.4),
        "digits": vote(m["n_digits"] / chars, 0.04, 0.2),
        "sentences": vote(words / (m["n_sentences"] + 1), 40, 120),
        "letter_words": vote(-m["n_letter_words"] / words, -0.65, -0.5),
        "capitals": vote(m["n_capitals"] / chars, 0.08, 0.3),
    }


def learn(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of *good* for each vote pattern (patterns x rules).

    Starts with one bad vote outweighing any good ones, as most texts satisfy
    most rules.  Pseudo-counts say that a rule is more often right than wrong,
    which keeps the two classes from changing places and decides where data
    are few.
    """
    good = 1 / (1 + np.exp(3.0 * (patterns < 0).sum(axis=1) - 2))
    ways = np.stack([patterns == v for v in (-1, 0, 1)]).astype(float)
    # Per class (good, bad) and vote (bad, abstain, good).
    prior = (1 + 0.01 * counts.sum()) * np.array([[[0.1], [0.3], [0.6]], [[0.4], [0.3], [0.3]]])
    for _ in range(rounds):
        weights = np.stack([good * counts, (1 - good) * counts])
        rates = np.einsum("cp,vpr->cvr", weights, ways) + prior
        rates /= rates.sum(axis=1, keepdims=True)
        share = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        score = np.log(share)[:, None] + np.einsum("vpr,cvr->cp", ways, np.log(rates))
        new = 1 / (1 + np.exp(np.clip(score[1] - score[0], -50, 50)))
        if np.abs(new - good).max(initial=0) < 1e-9:
            break
        good = new
    return good


def judged(measured: DataFrame, m: Column, least: float = 0.5) -> Column:
    """The verdict on rows whose measures are in column ``m`` of ``measured``.

    A struct of the measures, ``posterior``, ``base_failed`` (under 50 words, or over
    half of the words in repeated three-word windows) and ``kept`` (not base_failed
    and a posterior of ``least`` or more).  One pass over ``measured`` counts vote
    patterns, at most 3 to the number of rules.
    """
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    rules = votes(m)
    pattern = F.concat_ws(",", *[r.cast("string") for r in rules.values()])
    # Failed texts are counted under null: a filter would measure every text once more.
    counts = measured.groupBy(F.when(~failed, pattern).alias("pattern")).agg(F.count("*").alias("n")).collect()
    rows = [r for r in counts if r["pattern"] is not None]
    seen = np.array([[int(v) for v in r["pattern"].split(",")] for r in rows]).reshape(-1, len(rules))
    posterior = learn(seen, np.array([r["n"] for r in rows], dtype=float))
    known = F.create_map(*chain.from_iterable(
        (F.lit(r["pattern"]), F.lit(float(p))) for r, p in zip(rows, posterior))) if rows else None
    good = F.coalesce(known[pattern], F.lit(0.0)) if rows else F.lit(0.0)
    return F.struct(*[m[name].alias(name) for name in MEASURES], good.alias("posterior"), failed.alias("base_failed"),
                    (~failed & (good >= least)).alias("kept"))


def judge(docs: DataFrame, least: float = 0.5, column: str = "_quality") -> DataFrame:
    """``docs`` with the struct of :func:`judged` as ``column``.

    Null and blank texts have no words and fail.  Rows and other columns stay as
    they are; one called ``column`` is replaced.
    """
    own, = free_names(docs, "measures")
    measured = docs.drop(column).withColumn(own, measures("text"))
    return measured.withColumn(column, judged(measured.select(own), F.col(own), least)).drop(own)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document; each text is measured once."""
    docs = read_table(spark, data_dir, "documents")
    measured = materialize(docs.select("doc_id", measures("text").alias("m")))
    return measured.select("doc_id", judged(measured, F.col("m")).alias("q")).select("doc_id", *[F.col(f"q.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "posterior")])


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their own columns."""
    verdict, = free_names(docs, "verdict")
    return judge(docs, column=verdict).filter(F.col(verdict)["kept"]).drop(verdict)
