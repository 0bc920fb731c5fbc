"""Mixing a corpus's sources to target weights by Poisson replication.

Every source has a mean number of copies per document: its share of the target
volume over its own.  A document's number of copies is drawn from the Poisson
distribution with that mean by inverting it at a number in [0, 1) hashed from
the document and a seed.  Each document is thus decided alone, without knowing
any other; the same seed gives the same mix on any cluster.  The copies are
then dealt to partitions and ordered inside them by another hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import free_names, read_table
from tessera.operators.iterate import materialize

# Without given weights a source's weight is its volume to this power: small
# sources count for more than their size, large ones for less.
TEMPERATURE = 0.7
# The table of rates is sent to every task if it has up to so many numbers; a larger
# one is joined by shuffling.
BROADCAST_NUMBERS = 1_000_000


def unit_hash(*parts: Column) -> Column:
    """A number in [0, 1) from a 64-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(float(1 << 53))


def poisson_bounds(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... until what is left is negligible."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.concat(
            state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log_p))).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["sums"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None, volume: float | None) -> DataFrame:
    """(source, rate, bounds): mean copies of each source's documents."""
    sizes = materialize(docs.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).cast("double").alias("bytes")))
    if weights is None:
        weight = F.pow("bytes", F.lit(TEMPERATURE))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in pair]
        named = F.create_map(*pairs)[F.coalesce("source", F.lit(""))] if pairs else F.lit(None)
        weight = F.coalesce(named.cast("double"), F.lit(0.0))
    weighted = sizes.withColumn("weight", F.when(F.col("bytes") > 0, weight).otherwise(0.0))
    totals = weighted.agg(F.sum("bytes").alias("b"), F.sum("weight").alias("w")).first()
    target = float(volume if volume is not None else totals["b"] or 0)
    rate = F.when(F.col("weight") > 0, F.col("weight") / (totals["w"] or 1.0) * target / F.col("bytes"))
    rates = weighted.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))
    rates = materialize(rates.filter("rate > 0").withColumn("bounds", poisson_bounds(F.col("rate"))))
    numbers = rates.agg(F.sum(F.size("bounds") + F.coalesce(F.length("source"), F.lit(0)) + 2)).first()[0] or 0
    return F.broadcast(rates) if numbers <= BROADCAST_NUMBERS else rates


def mix(docs: DataFrame, weights: dict[str, float] | None = None, volume: float | None = None,
        seed: int = 0) -> DataFrame:
    """Copies of ``docs`` rows whose text volume follows ``weights`` by source.

    ``weights`` maps source to its share (scaled to sum 1; sources not named
    get none; ``""`` also stands for rows without a source).  Without it the
    shares are volumes to the power 0.7.  ``volume`` is the wanted size in
    bytes of text, by default that of ``docs``.  The result has the columns of
    ``docs`` and ``copy_no`` from 1, in random order.  Rows equal in doc_id and
    text get equal numbers of copies.  Sources without any text vanish.
    """
    source, rate, bounds, chance, n_copies, place = free_names(
        docs, "source", "rate", "bounds", "chance", "copies", "place")
    rates = source_rates(docs, weights, volume).withColumnsRenamed({"source": source, "rate": rate, "bounds": bounds})
    copies = F.size(F.filter(bounds, lambda bound: bound <= F.col(chance)))
    # Without copies there is no sequence, and the row goes.
    drawn = (docs.drop("copy_no").withColumn(chance, unit_hash(F.lit(seed), F.col("doc_id"), F.col("text")))
             .join(rates, F.col("source").eqNullSafe(F.col(source))).withColumn(n_copies, copies)
             .withColumn("copy_no", F.explode(F.when(F.col(n_copies) > 0, F.sequence(F.lit(1), F.col(n_copies)))))
             .drop(source, rate, bounds, chance, n_copies))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (drawn.withColumn(place, F.xxhash64(F.lit(seed + 1), "doc_id", "copy_no")).repartition(n, place)
            .sortWithinPartitions(place).drop(place))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that large sources weigh less than their size."""
    return mix(read_table(spark, data_dir, "documents"))
