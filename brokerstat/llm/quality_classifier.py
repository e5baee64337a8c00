"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random signature; its vector is the sum of the signatures of the
words around it, over the whole corpus.  Words are hashed to ROWS vectors, so the table has the
same size for any corpus, and partial tables simply add up.  A document is the mean of its words'
vectors, together with their spread; a two-layer network turns that into a probability, and a
temperature fitted on rows set aside calibrates it.

The network learns from at most about MAX_TRAINING_ROWS labelled rows outside the held-out fifth.
A text without words has zero features.  Without usable labels of both kinds the score is the
share of good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.llm.corpus import (WordCodes, corpus_table, id_remainder, labelled_sample,
                                   per_text)

ROWS, SIZE = 1 << 14, 32     # hashed words, and the length of a vector
BLOCKS = 64                  # the table is added up in so many parts
MAX_TRAINING_ROWS = 24_000
HIDDEN, EPOCHS, BATCH, RATE = 32, 40, 256, 3e-3
HELD_OUT = (5, 0)            # rows whose id remainder modulo 5 is 0 are never trained on
THRESHOLD = 0.3


def rows_of(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 14)).astype(np.int64)


def signatures() -> tuple[np.ndarray, np.ndarray]:
    """Of each row: the places of its two +1 and two -1 entries, and the signs."""
    places = np.random.default_rng(11).permuted(np.tile(np.arange(SIZE), (ROWS, 1)), axis=1)[:, :4]
    return places, np.array([1, 1, -1, -1], np.float32)


def context_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each word's vector the signatures of the words next to it; one table per task."""
    words, (places, signs) = WordCodes(plain=False), signatures()
    table = np.zeros(ROWS * SIZE)
    for batch in batches:
        # A separator of -1 keeps the last word of a text apart from the next text's first.
        lists = [np.append(rows_of(words.of(t)), -1) for t in batch["text"]]
        for start in range(0, len(lists), 500):
            rows = np.concatenate(lists[start:start + 500])
            left, right = rows[:-1], rows[1:]
            pairs = (left >= 0) & (right >= 0)
            left, right = left[pairs], right[pairs]
            for word, near in ((left, right), (right, left)):
                for k, sign in enumerate(signs):
                    table += sign * np.bincount(word * SIZE + places[near, k], minlength=ROWS * SIZE)
    blocks = table.astype(np.float32).reshape(BLOCKS, -1)
    yield pd.DataFrame({"block": range(BLOCKS), "sums": [b.tobytes() for b in blocks]})


def add_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the parts of each block as they stream in."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch["block"], batch["sums"]):
            totals[block] = totals.get(block, 0) + np.frombuffer(sums, np.float32)
    yield pd.DataFrame({"block": list(totals), "sums": [np.float32(t).tobytes() for t in totals.values()]})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all hashed words, from every text of ``docs``."""
    schema = "block int, sums binary"
    parts = docs.select("text").mapInPandas(context_sums, schema)
    blocks = parts.repartition(BLOCKS, "block").mapInPandas(add_blocks, schema).toPandas()
    table = np.zeros((BLOCKS, ROWS // BLOCKS * SIZE), np.float32)
    for block, sums in zip(blocks["block"], blocks["sums"]):
        table[block] = np.frombuffer(sums, np.float32)
    table = table.reshape(ROWS, SIZE)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors of a text's words, and the length of the mean."""
    if not len(codes):
        return np.zeros(2 * SIZE + 1, np.float32)
    rows, counts = np.unique(rows_of(codes), return_counts=True)
    share, found = (counts / len(codes)).astype(np.float32), vectors[rows]
    mean = share @ found
    spread = np.sqrt(np.maximum(share @ (found * found) - mean * mean, 0))
    return np.concatenate([mean, spread, [np.linalg.norm(mean)]]).astype(np.float32)


class Network:
    """One hidden layer of rectified units, fitted with Adam, and a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.centre, self.scale = x.mean(0), x.std(0) + 1e-6
        random = np.random.default_rng(5)
        self.layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        aside = np.arange(len(y)) % 5 == 0
        self._fit((x[~aside] - self.centre) / self.scale, y[~aside], random)
        logits = self.logits(x[aside])
        losses = {t: np.mean(np.logaddexp(0, -(2 * y[aside] - 1) * logits / t)) for t in np.geomspace(0.3, 8, 60)}
        self.temperature = min(losses, key=losses.get)

    def _fit(self, x: np.ndarray, y: np.ndarray, random) -> None:
        first, second, step = [np.zeros_like(p) for p in self.layers], [np.zeros_like(p) for p in self.layers], 0
        for _ in range(EPOCHS):
            order = random.permutation(len(y))
            for start in range(0, len(y), BATCH):
                i, step = order[start:start + BATCH], step + 1
                w1, b1, w2, b2 = self.layers
                hidden = np.maximum(x[i] @ w1 + b1, 0)
                error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -35, 35))) - y[i]) / len(i)
                back = np.outer(error, w2) * (hidden > 0)
                gradients = [x[i].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
                for k, g in enumerate(gradients):
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.layers[k] = self.layers[k] - RATE * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -35, 35)))


class Constant:
    """Stands in for a network when the labels hold fewer than two kinds."""

    def __init__(self, share: float):
        self.share = share

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), self.share)


def train_quality(docs: DataFrame, labels: DataFrame, vectors) -> Network | Constant:
    usable = labels.where((id_remainder(F.col("doc_id"), HELD_OUT[0]) != HELD_OUT[1])
                          & F.col("quality").isin(0, 1))
    sample = labelled_sample(usable, "quality", MAX_TRAINING_ROWS)
    words = WordCodes(plain=False)
    features = per_text(lambda text: (pooled(vectors.value, words.of(text)).tobytes(),), {"x": "binary"})
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "label", features("text")["x"].alias("x")).toPandas().sort_values("doc_id")
    y = rows["label"].to_numpy(np.float64)
    if len(y) < 10 or y.min() == y.max():
        return Constant(float(y.mean()) if len(y) else 0.5)
    return Network(np.stack([np.frombuffer(x, np.float32) for x in rows["x"]]).astype(np.float64), y)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: whether it was held out, its probability of being good, and the prediction."""
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(docs))
    model = context.broadcast(train_quality(docs, labels, vectors))
    words = WordCodes(plain=False)

    def score(text: str) -> tuple[float]:
        return (float(model.value.probability(pooled(vectors.value, words.of(text))[None])[0]),)

    return docs.select(
        "doc_id", (id_remainder(F.col("doc_id"), HELD_OUT[0]) == HELD_OUT[1]).alias("held_out"),
        per_text(score, {"score": "double"})("text")["score"].alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality_scores(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
