"""Mixing sources to target weights by Poisson replication.

A source whose target share is r times its present share gives each of its documents a number of
copies drawn from a Poisson distribution with mean r.  The draw inverts the distribution at a
number hashed from the document and a seed, so it needs no coordination, and a rerun gives the same
mix.  Copies then go to places of a global order hashed from document, copy and seed.

Sources without a target keep their present weight.  A null source is a source of its own; null and
empty texts have size zero but are copied like the others.  Rows without an id are told apart by
their text.  Repeated rows draw the same number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.llm.corpus import corpus_table, stored

FLATTEN = 0.7            # default targets: each source's share of the text to this power
SEED = 20240501
BROADCAST_SOURCES = 20_000  # with more sources the rates are joined by a salted shuffle
SALTS = 64


def text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("double")


def flattened_targets(docs: DataFrame, power: float = FLATTEN) -> DataFrame:
    """(source, weight): the share of text to a power, which lifts small sources."""
    sizes = docs.groupBy("source").agg(F.sum(text_bytes()).alias("size"))
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, rate, steps): the mean number of copies of a source's documents that gives the
    targets at an unchanged total size, and the cumulative Poisson distribution with that mean."""
    sizes = docs.groupBy("source").agg(F.sum(text_bytes()).alias("size"))
    wanted = targets.select(F.col("source").alias("target_source"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    both = sizes.join(wanted, F.col("source").eqNullSafe(F.col("target_source")), "left")
    # Only sources with a target trade size with each other.
    total = both.where("weight is not null").agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rates = both.join(F.broadcast(total)).select("source", F.coalesce(  # one row of totals
        F.when((F.col("size") > 0) & (F.col("all_weight") > 0),
               F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")), F.lit(1.0)).alias("rate"))

    def distribution(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(steps=[poisson_steps(r) for r in rows["rate"]])

    return rates.mapInPandas(distribution, "source string, rate double, steps array<double>")


def poisson_steps(mean: float) -> np.ndarray:
    """P(X <= 0), P(X <= 1), ... up to where double precision ends."""
    if mean <= 0:
        return np.ones(1)
    k = np.arange(int(mean + 12 * mean ** 0.5 + 25))
    logs = k * np.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(k[1:]))])
    return np.minimum(np.cumsum(np.exp(logs)), 1)


def identity() -> list[Column]:
    """What the hashes of a document start from: its id, or its text if it has none."""
    return [F.col("doc.doc_id"), F.when(F.col("doc.doc_id").isNull(), F.col("doc.text"))]  # hashes pass over nulls


def uniform(*columns: Column | str | int) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*[F.lit(c) if isinstance(c, int) else c for c in columns]), 11) / F.lit(float(1 << 53))


def replicated(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc, copy, place) for every copy of a document, in the order of ``place``.  ``doc`` holds the columns
    of ``docs``, whatever their names."""
    rates = stored(repetition_rates(docs, targets), "mixing_rates")
    docs = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.col("doc.source").eqNullSafe(F.col("source"))
    if rates.count() <= BROADCAST_SOURCES:
        joined = docs.join(F.broadcast(rates), same)
    else:
        salted = rates.withColumn("rate_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = docs.withColumn("doc_salt", F.pmod(F.xxhash64(*identity()), F.lit(SALTS)).cast("int")).join(
            salted, same & (F.col("doc_salt") == F.col("rate_salt")))
    # The number of steps not above the draw is the smallest count whose cumulative probability exceeds it.
    copies = joined.withColumn("draw", uniform(*identity(), seed)).select(
        "doc", F.size(F.filter("steps", lambda p: p <= F.col("draw"))).alias("copies")).where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    return copies.withColumn("place", F.xxhash64(*identity(), "copy", F.lit(seed + 1))).orderBy("place")


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to flattened source weights, with its own columns, in shuffled order."""
    return replicated(docs, flattened_targets(docs)).select("doc.*")


def mixed_corpus_job(spark: SparkSession, folder: str) -> DataFrame:
    docs = corpus_table(spark, folder, "documents").select("doc_id", "source", "text")
    return replicated(docs, flattened_targets(docs)).select("doc.*", "copy", "place")
