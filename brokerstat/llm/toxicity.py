"""Toxicity scores from FTRL-proximal logistic regression over hashed word features.

Features are a text's distinct words, word pairs and pairs around one skipped word, hashed to
2^BITS places.  Training is online: per-coordinate learning rates, and an L1 penalty that keeps
most weights at exactly zero, so the model is a short list of (place, weight) rows that is cheap to
broadcast whatever the size of the corpus.  It is fitted on at most about MAX_TRAINING_ROWS
labelled rows outside the held-out third; every document is scored over its whole text.

A text without words has only the bias feature.  Without usable labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.llm.corpus import (WordCodes, corpus_table, id_remainder, labelled_sample,
                                   per_text, stored)

BITS = 20
MAX_TRAINING_ROWS = 24_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 4.0, 1.0
HELD_OUT = (3, 1)  # rows whose id remainder modulo 3 is 1 are never trained on
THRESHOLD = 0.7


def features(codes: np.ndarray) -> np.ndarray:
    """Places of a text's distinct words, pairs and skip-pairs; place 0 is the bias."""
    one, two, skip, mix = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F,
                                                  0x165667B19E3779F9, 0xD6E8FEB86659FD93))
    hashed = np.concatenate([codes * one, codes[:-1] * two + codes[1:] * one,
                             codes[:-2] * skip + codes[2:] * two])
    hashed = ((hashed ^ (hashed >> np.uint64(32))) * mix) >> np.uint64(64 - BITS)
    return np.unique(np.append(hashed, np.uint64(0))).astype(np.int32)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Ftrl:
    """Per-coordinate FTRL-proximal state; weights are derived from it when needed."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, places) -> np.ndarray:
        z, n = self.z[places], self.n[places]
        return np.where(np.abs(z) <= L1, 0.0,
                        -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, places: np.ndarray, label: int) -> None:
        weights = self.weights(places)
        gradient = sigmoid(weights.sum()) - label
        before = self.n[places]
        after = before + gradient * gradient
        self.z[places] += gradient - (np.sqrt(after) - np.sqrt(before)) / ALPHA * weights
        self.n[places] = after


def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn from (places, label) in the order given; the model is all that is kept of them."""
    model = Ftrl(1 << BITS)
    for batch in batches:
        for places, label in zip(batch["places"], batch["label"].to_pylist()):
            model.learn(places.values.to_numpy(), label)
    weights = model.weights(slice(None)).astype(np.float32)
    places = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(weights[places])], ["place", "weight"])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places with a weight, in order, and their weights, learnt from labelled rows that are not held out.

    Every epoch is a pass over the stored features in an order of its own.  Spark sorts them, on disk
    if need be, so long texts don't add up in the task that trains."""
    usable = labels.where((id_remainder(F.col("doc_id"), HELD_OUT[0]) != HELD_OUT[1])
                          & F.col("toxic").isin(0, 1))
    sample = labelled_sample(usable, "toxic", MAX_TRAINING_ROWS)
    words = WordCodes()
    found = per_text(lambda text: (features(words.of(text)),), {"places": "array<int>"})
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "label", found("text")["places"].alias("places")), "toxicity_examples")
    epochs = examples.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(EPOCHS)))).repartition(1).sortWithinPartitions(
        "epoch", F.xxhash64("epoch", "doc_id"), "places")
    fitted = epochs.select("places", "label").mapInArrow(fit, "place int, weight float").toPandas()
    return fitted["place"].to_numpy(np.int32), fitted["weight"].to_numpy(np.float32)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: whether it was held out, its score, and the prediction."""
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity(docs, labels))
    words = WordCodes()

    def score(text: str) -> tuple[float]:
        (places, weights), found = model.value, features(words.of(text))
        at = np.searchsorted(places, found)
        known = at < len(places)
        known[known] = places[at[known]] == found[known]
        return (float(sigmoid(weights[at[known]].sum(dtype=np.float64))),)

    return docs.select(
        "doc_id", (id_remainder(F.col("doc_id"), HELD_OUT[0]) == HELD_OUT[1]).alias("held_out"),
        per_text(score, {"score": "double"})("text")["score"].alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity_scores(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
