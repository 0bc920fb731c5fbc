"""Allow or block web pages by their URL.

Rules written by hand decide where they fit.  For all other URLs a logistic
regression on hashed character n-grams of host and path gives the verdict.  It
is trained from a small table of labelled URLs; those that a rule decides can
serve as one.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table

FEATURES = 1 << 14
# Labelled URLs that the classifier is fitted on, taken in order of a hash.
TRAINING_ROWS = 20_000
# (verdict, host, path prefix)
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Set ``host`` (A-Z lower-cased) and ``path``, both empty without ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.substring("url", at + 3, F.length("url"))).otherwise("")
    parts = r"^([^/?#]*)([^?#]*)"
    return pages.withColumns({
        "host": F.coalesce(F.translate(F.regexp_extract(rest, parts, 1), ascii_uppercase,
                                       ascii_lowercase), F.lit("")),
        "path": F.coalesce(F.regexp_extract(rest, parts, 2), F.lit(""))})


def first_rule(rules: Sequence[tuple[str, str, str]], result: int | None = None) -> Column:
    """The longest rule that fits ``host`` and ``path``, or its part ``result``.

    A rule fits its host and all subdomains if the path starts with its own.
    The list is short, written by people, and becomes one expression.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = (((F.col("host") == rule[1]) | F.endswith(F.col("host"), F.lit("." + rule[1])))
                & F.startswith(F.col("path"), F.lit(rule[2])))
        found = F.when(fits, rule[1] + rule[2] if result is None else rule[result]).otherwise(found)
    return found


def ngrams(text: Column, mark: str, sizes: Sequence[int] = (3, 4)) -> Column:
    """Character n-grams of ``text`` between two bars, marked by where they are from."""
    whole = F.concat(F.lit("|"), text, F.lit("|"))
    return F.concat(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(whole) - n + 1, F.lit(1))),
                    lambda i, n=n: F.concat(F.lit(mark), F.substring(whole, i, F.lit(n))))
        for n in sizes])


def features(pages: DataFrame) -> DataFrame:
    grams = pages.withColumn("_grams", F.concat(ngrams(F.col("host"), "h"), ngrams(F.col("path"), "p")))
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    return hashing.transform(grams).drop("_grams")


def fit(labelled: DataFrame) -> LogisticRegressionModel | None:
    """A classifier from ``url`` and ``verdict``; None if no URL is labelled."""
    rows = (labelled.select("url", "verdict").filter(F.col("verdict").isin("allow", "block"))
            .orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS))
    training = features(with_url_parts(rows)).select(
        "_features", (F.col("verdict") == "block").cast("double").alias("_label")).cache()
    try:
        if training.isEmpty():
            return None
        return LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01,
                                  maxIter=50, predictionCol="_block", rawPredictionCol="_raw",
                                  probabilityCol="_probability").fit(training)
    finally:
        training.unpersist()


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = tuple(RULES),
          labelled: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    ``labelled`` (url, verdict) trains the classifier; by default the pages
    that a rule decides do.  Without any label what no rule decides is
    allowed.  A null url has an empty host and path and is judged like any
    other.  Columns of these names are replaced, others stay.
    """
    parts = with_url_parts(pages.drop("rule", "verdict")).withColumns(
        {"rule": first_rule(rules), "_ruled": first_rule(rules, 0)})
    if labelled is None:
        labelled = parts.filter("rule is not null").select("url", F.col("_ruled").alias("verdict"))
    model = fit(labelled)
    if model is None:
        return parts.withColumn("verdict", F.coalesce("_ruled", F.lit("allow"))).drop("_ruled")
    predicted = F.when(F.col("_block") == 1, "block").otherwise("allow")
    return (model.transform(features(parts))
            .withColumn("verdict", F.coalesce("_ruled", predicted))
            .drop("_ruled", "_features", "_raw", "_probability", "_block"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict")
