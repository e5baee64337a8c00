"""Vector codes: each part of a vector is replaced by the number of the nearest entry of a small codebook.

Codebooks are fitted by Lloyd's rounds over two kinds of trees.  Blocks of vectors keep, for every part
position, their parts in a tree of boxes with the sums of what lies inside.  The codebook's entries form
a second tree.  A round walks both together: the least and greatest distance between two boxes rule
out entries for whole groups of parts; a group with one entry left is assigned as a whole, by its cached
sum; only parts in boxes that stay undecided are measured one by one, in whole numbers.  The result is
that of comparing every part with every entry.

The trees are built once and stored.  A round reads them where they lie and sends home only sums, as
many as a codebook has numbers.

Left out are vectors with another number of components than expected, and null or holding null,
NaN or infinite components.  Repeated rows count as often as they occur.  A null id comes after all others.
With fewer vectors than entries the codebooks are shorter.  Without vectors there are no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.llm.corpus import corpus_table, stored
from brokerstat.llm.vectors import first_vectors, packed, row_blocks, unpacked, usable, whole_numbers

LENGTH = 64
PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LEAF = 16  # parts in the smallest boxes, at least

TREES = "ids array<bigint>, labels array<bigint>, n int, places binary, points binary, low binary, high binary, sums binary"
TREES_ARROW = pa.schema({"ids": pa.list_(pa.int64()), "labels": pa.list_(pa.int64()), "n": pa.int32(), **{
    c: pa.binary() for c in ("places", "points", "low", "high", "sums")}})


def depth_for(n: int, leaf: int) -> int:
    """Levels of halving that leave at least ``leaf`` of ``n`` points in every box."""
    return max(0, (n // leaf).bit_length() - 1)


def level_starts(n: int, depth: int) -> np.ndarray:
    """Where each of the 2 ** depth boxes of a level starts in tree order, and ``n``."""
    return np.arange((1 << depth) + 1) * n >> depth


class BoxTrees:
    """One balanced tree for each of several equally large sets of points.

    ``places[t]`` are the points' original positions in tree order.  ``low``, ``high`` and ``sums`` hold the
    boxes level by level, the root first; the children of box i are 2i + 1 and 2i + 2.
    """

    def __init__(self, places: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray, depth: int):
        self.places, self.points, self.low, self.high, self.sums, self.depth = places, points, low, high, sums, depth

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> BoxTrees:
        """Halve every set again and again, each box along its widest side."""
        trees, n, width = points.shape
        depth = depth_for(n, leaf)
        places = np.tile(np.arange(n), (trees, 1))
        row = np.arange(trees)[:, None]
        for level in range(depth):
            starts = level_starts(n, level)
            now = points[row, places]
            wide = (np.maximum.reduceat(now, starts[:-1], 1) - np.minimum.reduceat(now, starts[:-1], 1)).argmax(2)
            box = np.repeat(np.arange(1 << level), np.diff(starts))
            side = np.take_along_axis(now, wide[:, box][:, :, None], 2)[:, :, 0]
            places = places[row, np.lexsort((side, np.broadcast_to(box, side.shape)), axis=1)]
        points = points[row, places]
        starts = level_starts(n, depth)[:-1]
        levels = [[f.reduceat(points, starts, 1) for f in (np.minimum, np.maximum, np.add)]]
        for _ in range(depth):
            halves = [x.reshape(trees, -1, 2, width) for x in levels[0]]
            levels.insert(0, [halves[0].min(2), halves[1].max(2), halves[2].sum(2)])
        return cls(places, points, *[np.concatenate(x, 1) for x in zip(*levels)], depth)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def assign(parts: BoxTrees, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries of all parts, in tree order, with each entry's number of parts and their sum."""
    (trees, n, width), count = parts.points.shape, codebooks.shape[1]
    entries = BoxTrees.over(codebooks, 1)
    labels = np.zeros(trees * n, np.int64)
    numbers, sums = np.zeros((trees, count), np.int64), np.zeros((trees, count, width), np.int64)
    # Pairs of a box of parts and a box of entries that may still hold nearest entries of these parts.
    tree, box, group = np.arange(trees), np.zeros(trees, np.int64), np.zeros(trees, np.int64)
    level = entry_level = 0
    while True:
        low, high = parts.low[tree, box], parts.high[tree, box]
        entry_low, entry_high = entries.low[tree, group], entries.high[tree, group]
        least = (np.maximum(np.maximum(low - entry_high, entry_low - high), 0) ** 2).sum(1)
        most = (np.maximum(high - entry_low, entry_high - low) ** 2).sum(1)
        # The pairs of one box stand together.  Entries beyond another one's greatest distance are out.
        new = np.r_[True, (tree[1:] != tree[:-1]) | (box[1:] != box[:-1])]
        of = np.cumsum(new) - 1
        near = least <= np.minimum.reduceat(most, np.flatnonzero(new))[of]
        tree, box, group, of = tree[near], box[near], group[near], of[near]
        starts = level_starts(n, level)
        first, length = starts[box - ((1 << level) - 1)], np.diff(starts)[box - ((1 << level) - 1)]
        if entry_level == entries.depth:
            entry_starts = level_starts(count, entry_level)
            entry, alike = entry_starts[group - ((1 << entry_level) - 1)], np.diff(entry_starts)[group - ((1 << entry_level) - 1)]
            sure = (np.bincount(of)[of] == 1) & (alike == 1)
            t, e = tree[sure], entries.places[tree[sure], entry[sure]]
            labels[spans(t * n + first[sure], length[sure])] = np.repeat(e, length[sure])
            np.add.at(numbers, (t, e), length[sure])
            np.add.at(sums, (t, e), parts.sums[t, box[sure]])
            tree, box, group = tree[~sure], box[~sure], group[~sure]
            if level == parts.depth or not len(tree):
                break
        else:
            tree, box, group = np.repeat(tree, 2), np.repeat(box, 2), np.repeat(2 * group + 1, 2)
            group[1::2] += 1
            entry_level += 1
        if level < parts.depth:
            tree, box, group = np.tile(tree, 2), np.r_[2 * box + 1, 2 * box + 2], np.tile(group, 2)
            order = np.lexsort((group, box, tree))
            tree, box, group = tree[order], box[order], group[order]
            level += 1
    if len(tree):
        first, length, entry, alike = first[~sure], length[~sure], entry[~sure], alike[~sure]
        pair = np.repeat(np.arange(len(tree)), alike)
        tree, first, length, entry = tree[pair], first[pair], length[pair], entries.places[tree[pair], spans(entry, alike)]
        points, best = parts.points.reshape(-1, width), np.full(trees * n, np.iinfo(np.int64).max)
        for e in range(count):  # ascending, so that ties stay with the lower number
            mine = entry == e
            at = spans(tree[mine] * n + first[mine], length[mine])
            distance = ((points[at] - codebooks[np.repeat(tree[mine], length[mine]), e]) ** 2).sum(1)
            better = distance < best[at]
            best[at[better]], labels[at[better]] = distance[better], e
        at = np.flatnonzero(best < np.iinfo(np.int64).max)
        np.add.at(numbers, (at // n, labels[at]), 1)
        np.add.at(sums, (at // n, labels[at]), points[at])
    return labels.reshape(trees, n), numbers, sums


def part_trees(vectors: DataFrame) -> DataFrame:
    """Blocks of ``vectors(vec_id, label, vector)`` with a tree for every part position."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in row_blocks(batches, "vector"):
            trees = BoxTrees.over(matrix.reshape(len(matrix), PARTS, -1).swapaxes(0, 1), LEAF)
            yield pa.RecordBatch.from_pylist([{
                "ids": rows["vec_id"].to_pylist(), "labels": rows["label"].to_pylist(), "n": len(matrix),
                **{c: packed(getattr(trees, c)) for c in ("places", "points", "low", "high", "sums")}}], TREES_ARROW)

    return vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "vector").mapInArrow(build, TREES)


def loaded(row: dict, width: int) -> BoxTrees:
    n, depth = row["n"], depth_for(row["n"], LEAF)
    boxes = (PARTS, (2 << depth) - 1, width)
    return BoxTrees(unpacked(row["places"], PARTS, n), unpacked(row["points"], PARTS, n, width),
                    *[unpacked(row[c], *boxes) for c in ("low", "high", "sums")], depth)


def next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round.  A codebook has PARTS x ENTRIES rows, whatever the number of vectors."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, sums = 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                _, more, total = assign(loaded(row, codebooks.shape[2]), codebooks)
                numbers, sums = numbers + more, sums + total
        if not isinstance(numbers, int):
            part, entry = np.nonzero(numbers)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(numbers[part, entry]), pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))],
                ["part", "entry", "n", "sums"])

    parts = trees.mapInArrow(add_up, "part bigint, entry bigint, n bigint, sums array<bigint>")
    totals = parts.select("part", "entry", "n", F.posexplode("sums").alias("place", "total")).groupBy("part", "entry", "place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))
    after = codebooks.copy()
    for r in totals.collect():
        after[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
    return after


def encoded(vectors: DataFrame, length: int = LENGTH, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) for every usable row of ``vectors(vec_id, embedding, label)``, and the codebooks."""
    kept = vectors.where(usable("embedding", length)).select("vec_id", "label", whole_numbers("embedding", scale).alias("vector"))
    start = np.array(first_vectors(kept, ENTRIES, F.col("vec_id")), np.int64).reshape(-1, PARTS, length // PARTS).swapaxes(0, 1)
    trees = stored(part_trees(kept), "part_trees")
    codebooks = start
    for _ in range(rounds if start.size else 0):
        codebooks = next_codebooks(trees, codebooks)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = loaded(row, codebooks.shape[2])
                labels, _, _ = assign(parts, codebooks)
                error = ((parts.points - codebooks[np.arange(PARTS)[:, None], labels]) ** 2).sum(2)
                code, total = np.zeros((row["n"], PARTS), np.uint8), np.zeros(row["n"], np.int64)
                for p in range(PARTS):
                    code[parts.places[p], p] = labels[p]
                    total[parts.places[p]] += error[p]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.int64()),
                     pa.array([c.tobytes().hex() for c in code]), pa.array(total)], ["vec_id", "label", "code", "error"])

    return trees.mapInArrow(codes, "vec_id bigint, label bigint, code string, error bigint"), codebooks


def codes_with_errors(vectors: DataFrame) -> DataFrame:
    """Every vector's code and squared error, the error of all vectors with its label, and the SHA-256 of the codebooks."""
    codes, codebooks = encoded(vectors)
    codes = stored(codes, "vector_codes")
    # Stored sums let adaptive execution split a label that holds many of the rows.
    sums = stored(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label_errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def codes_job(spark: SparkSession, folder: str) -> DataFrame:
    return codes_with_errors(corpus_table(spark, folder, "embeddings"))
