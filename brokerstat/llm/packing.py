"""Packing tokenized documents into fixed-length sequences with few gaps.

Every document is its token ids and a closing id.  Only longer ones are cut, into full sequences
and a rest.  The pieces are packed by linear grouping: the large lengths are dealt into groups of
equal cardinality and rounded up to the longest of their group; for these few sizes, the best mix
of configurations (multisets that fit a sequence) comes from a linear programme solved by column
generation; actual pieces then take the places of the rounded ones, and what is left over, with all
small pieces, goes best-fit into the gaps.

The plan needs only how many pieces there are of each length, at most CAPACITY numbers, whatever
the size of the corpus.  It is a list of sequence shapes with counts, and pieces find their place
by their number within their length.  Texts reach one task each, once, for tokenizing.

Null and empty texts are one closing id.  Rows may repeat; every row is packed.
"""

from __future__ import annotations

import functools
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerstat.llm.corpus import corpus_table, small_batches, stored

CAPACITY = 2048
CLOSING_ID = 0
TOKENIZER = "word_bpe_49k.json"
LARGE = (2, 3, 4)       # plans are made with lengths over a half, a third or a quarter as the large ones
GROUPS = 40             # rounded sizes of the large lengths
MEMORY_WORDS = 400_000  # words whose ids a Python worker remembers
PIECES = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()})


class WordIds(dict):
    """The ids, as bytes, of a stretch of text without white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        # Case is dropped and punctuation is split from letters, so most words share their ids
        # with a plain one, and plain ASCII words need no normalizing or splitting.
        if word[-1:] in (".", ",", "!") and word[:-1].isascii() and word[:-1].isalpha():
            ids = self[word[:-1].lower()] + self[word[-1]]
        elif word.isascii() and word.isalpha():
            plain = word.lower()
            ids = self[plain] if plain != word else self._encoded([word])
        elif "<|" in word:  # may hold a special token
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            normal = self.tokenizer.normalizer.normalize_str(word)
            ids = self._encoded([part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)])
        self[word] = ids
        return ids

    def _encoded(self, parts: list[str]) -> bytes:
        return np.array([t.id for part in parts for t in self.model.tokenize(part)], "<u4").tobytes()

    def of(self, text: str) -> bytes:
        # The tokenizer drops white space and never joins across it, so words can be encoded alone.
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" ")))


@functools.cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts and checksums of every piece: (doc_id, piece, start, length, ids_crc32)."""
    size = 4 * CAPACITY

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, closing = word_ids(tokenizer), np.array([CLOSING_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):  # one text at a time becomes a Python string
                ids = words.of(text.as_py() or "") + closing
                rows += [(doc_id.as_py(), i, i * CAPACITY, len(part) // 4, zlib.crc32(part))
                         for i, part in enumerate(ids[at:at + size] for at in range(0, len(ids), size))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types)], schema=PIECES)

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def group_sizes(counts: dict[int, int], large: int, groups: int) -> dict[int, int]:
    """Each large length's rounded size: the longest length of its group of equal cardinality."""
    lengths = sorted((l for l in counts if large < l < CAPACITY), reverse=True)
    share = max(1, -(-sum(counts[l] for l in lengths) // groups))
    rounded, seen, top = {}, 0, 0
    for length in lengths:
        if not rounded or seen // share != (seen - counts[last]) // share:
            top = length
        rounded[length] = top
        seen, last = seen + counts[length], length
    return rounded


def fullest(values: np.ndarray, sizes: list[int]) -> tuple[float, np.ndarray]:
    """The configuration of greatest value that fits a sequence (a knapsack, one piece a round)."""
    best, choices = np.zeros(CAPACITY + 1), []
    for _ in range(CAPACITY // min(sizes)):
        options = np.full((len(sizes) + 1, CAPACITY + 1), -np.inf)
        options[-1] = best
        for i, size in enumerate(sizes):
            options[i, size:] = best[:CAPACITY + 1 - size] + values[i]
        choices.append(options.argmax(0))
        best = options.max(0)
    counts, room = np.zeros(len(sizes)), CAPACITY
    for choice in reversed(choices):
        if choice[room] < len(sizes):
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return best[CAPACITY], counts


def configurations(sizes: list[int], wanted: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Configurations of ``sizes`` and how often to use each, rounded down to whole sequences."""
    basis = np.diag([float(CAPACITY // s) for s in sizes])
    used = np.linalg.solve(basis, wanted)
    for _ in range(20 * len(sizes)):
        value, column = fullest(np.linalg.solve(basis.T, np.ones(len(sizes))), sizes)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        basis[:, leaving] = column
        used = np.maximum(np.linalg.solve(basis, wanted), 0)
    return [(basis[:, i], int(used[i] + 1e-9)) for i in range(len(sizes)) if used[i] >= 1]


def plan(counts: dict[int, int]) -> list[tuple[list[int], int]]:
    """The plan with the fewest sequences, over what may count as a large length."""
    return min((plan_with(counts, CAPACITY // part, GROUPS) for part in LARGE), key=lambda p: sum(n for _, n in p))


def plan_with(counts: dict[int, int], large: int, groups: int) -> list[tuple[list[int], int]]:
    """Sequence shapes (the lengths inside, in order) and how many sequences have each shape.

    Every piece counted in ``counts`` is placed exactly once.
    """
    left = dict(counts)
    shapes: list[tuple[list[int], int]] = []
    if left.get(CAPACITY):
        shapes.append(([CAPACITY], left.pop(CAPACITY)))
    rounded = group_sizes(left, large, groups)
    open_shapes: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    if rounded:
        sizes = sorted(set(rounded.values()))
        members = {s: sorted((l for l in rounded if rounded[l] == s), reverse=True) for s in sizes}
        wanted = np.array([float(sum(left[l] for l in members[s])) for s in sizes])
        for column, times in configurations(sizes, wanted):
            slots = [s for s, n in zip(sizes, column) for _ in range(int(round(n)))]
            while times:
                # The longest actual pieces left take the slots, as many sequences as they all last.
                need, shape = defaultdict(int), []
                for slot in slots:
                    length = next((l for l in members[slot] if left[l] > need.get(l, 0)), None)
                    if length:
                        need[length] += 1
                        shape.append(length)
                if not shape:
                    break
                n = min([times, *(left[l] // k for l, k in need.items())])
                for length, k in need.items():
                    left[length] -= n * k
                open_shapes[CAPACITY - sum(shape)].append((shape, n))
                times -= n
    gaps = sorted(open_shapes)
    for length in sorted((l for l in left if left[l]), reverse=True):
        todo = left[length]
        while todo:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                fit = CAPACITY // length
                whole, rest = divmod(todo, fit)
                added = [([length] * fit, whole)] * (whole > 0) + [([length] * rest, 1)] * (rest > 0)
                todo = 0
            else:
                gap = gaps[at]
                shape, n = open_shapes[gap].pop()
                if not open_shapes[gap]:
                    gaps.pop(at)
                each = min(gap // length, max(1, todo // n))
                full = min(n, todo // each)
                todo -= full * each
                added = [(shape + [length] * each, full)] + [(shape, n - full)] * (n > full)
            for shape, n in added:
                gap = CAPACITY - sum(shape)
                if not open_shapes[gap]:
                    insort(gaps, gap)
                open_shapes[gap].append((shape, n))
    return shapes + [s for gap in sorted(open_shapes) for s in open_shapes[gap]]


def places(shapes: list[tuple[list[int], int]]) -> pd.DataFrame:
    """For each length, runs of piece numbers that share a shape: ``first`` number, pieces ``each``
    sequence takes, the shape's first ``sequence``, and the ``offset`` of the first of them."""
    rows, taken, sequence = [], defaultdict(int), 0
    for shape, n in shapes:
        starts = dict(zip(reversed(shape), reversed([0, *accumulate(shape)][:-1])))
        for length, offset in starts.items():
            each = shape.count(length)
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += n * each
        sequence += n
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"])


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each length.  A frequent length is counted in many parts."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "row"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("from"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "row")
    return rows.withColumn("inside", F.row_number().over(inside) - 1).join(starts, ["length", "part"]).withColumn(
        "number", F.col("from") + F.col("inside")).drop("part", "inside", "from")


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per piece with its place: sequence_id and offset."""
    rows = stored(pieces(docs, tokenizer).withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # at most CAPACITY rows
    runs = places(plan(counts))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ordered = runs.sort_values(["length", "first"])
        starts = ordered["length"].to_numpy() << 48 | ordered["first"].to_numpy()
        each, sequence, offset = (ordered[c].to_numpy() for c in ("each", "sequence", "offset"))
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            run = np.searchsorted(starts, length << 48 | number, "right") - 1
            nth = number - ordered["first"].to_numpy()[run]
            yield batch.drop(columns=["number", "row"]).assign(
                sequence_id=sequence[run] + nth // each[run],
                offset=offset[run] + nth % each[run] * length).astype({"doc_id": "Int64"})

    return numbered(rows).select("doc_id", "piece", "start", "length", "ids_crc32", "number", "row").mapInPandas(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_job(spark: SparkSession, folder: str) -> DataFrame:
    return pack(corpus_table(spark, folder, "documents"), tokenizer_path())
