"""Clusters and codes of vectors against a comparison of every vector with every centroid or entry."""

from __future__ import annotations

import collections
import hashlib
import math

import numpy as np
import pytest

from brokerstat.llm import centroid_clusters, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, n int, error string"


def rows_of(seed: int, count: int) -> list[tuple]:
    """Vectors around a few centres, with odd rows among them: repeats, gaps, other lengths, null ids."""
    random = np.random.default_rng(seed)
    centres = random.normal(0, 0.2, (5, 64))
    vectors = [(centres[i % 5] + random.normal(0, 0.01 if i % 3 else 0.2, 64)).astype("f4").tolist() for i in range(count)]
    rows = [(i, v, None if i % 7 == 0 else i % 3, "x", 1, "y") for i, v in enumerate(vectors)]
    nan, gap, infinite = list(vectors[0]), list(vectors[1]), list(vectors[2])
    nan[3], gap[5], infinite[63] = math.nan, None, math.inf
    odd = [(900 + i, v, 1, None, None, None) for i, v in enumerate([None, [], nan, gap, infinite, vectors[3][:63]])]
    copies = [(1000 + i, vectors[4], 2, None, None, None) for i in range(count // 3)]
    return rows + odd + copies + [(None, vectors[9], 1, None, None, None), (17, vectors[17], 2, None, None, None)]


def kept(rows: list[tuple], scale: int) -> list[tuple]:
    whole = [r for r in rows if r[1] and len(r[1]) == 64 and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], np.floor(scale * np.array(r[1], "f8")).astype("i8"), r[2]) for r in whole]


def means(points: np.ndarray, nearest: np.ndarray, before: np.ndarray) -> np.ndarray:
    after = before.copy()
    for k in range(len(before)):
        if (nearest == k).any():
            after[k] = points[nearest == k].sum(0) // (nearest == k).sum()
    return after


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(2)


def digest(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


@pytest.mark.parametrize("count", [1, 9, 400])
def test_clusters(spark, count):
    rows = rows_of(count, max(count, 18)) if count > 1 else rows_of(1, 18)[:1]
    vectors = kept(rows, centroid_clusters.SCALE)
    key = lambda v: (v[0] is None, hashlib.sha256(f"1:{v[0]}".encode()).hexdigest(), v[1].tolist())
    points = np.stack([v[1] for v in vectors])
    centres = np.stack([v[1] for v in sorted(vectors, key=key)[:centroid_clusters.CENTROIDS]])
    for _ in range(centroid_clusters.ROUNDS):
        centres = means(points, squared(points, centres).argmin(1), centres)
    distances = squared(points, centres)
    nearest, least = distances.argmin(1), distances.min(1)
    expected = collections.Counter(
        (v[0], int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), digest(centres[c]))
        for v, c, d in zip(vectors, nearest, least))
    got = centroid_clusters.clusters_with_inertia(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert collections.Counter(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("count", [1, 18, 700])
def test_codes(spark, count):
    rows = rows_of(count, max(count, 18)) if count > 1 else rows_of(1, 18)[:1]
    vectors = kept(rows, vector_codes.SCALE)
    vectors.sort(key=lambda v: (v[0] is None, v[0] or 0, v[1].tolist()))
    parts = np.stack([v[1] for v in vectors]).reshape(len(vectors), 8, 8)
    books = parts[:vector_codes.ENTRIES].swapaxes(0, 1).copy()
    for _ in range(vector_codes.ROUNDS):
        books = np.stack([means(parts[:, p], squared(parts[:, p], books[p]).argmin(1), books[p]) for p in range(8)])
    distances = [squared(parts[:, p], books[p]) for p in range(8)]
    codes = np.stack([d.argmin(1) for d in distances], 1)
    errors = sum(d.min(1) for d in distances)
    per_label = collections.Counter()
    for v, e in zip(vectors, errors):
        per_label[v[2]] += int(e)
    expected = collections.Counter((v[0], bytes(c.tolist()).hex(), int(e), per_label[v[2]], digest(books))
                                   for v, c, e in zip(vectors, codes, errors))
    got = vector_codes.codes_with_errors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert collections.Counter(map(tuple, got.collect())) == expected


def test_no_vectors_give_no_rows(spark):
    for rows in ([], [(1, None, 1, None, None, None)]):
        empty = spark.createDataFrame(rows, SCHEMA)
        assert centroid_clusters.clusters_with_inertia(empty).count() == 0
        assert vector_codes.codes_with_errors(empty).count() == 0


def test_trees_assign_whole_boxes_like_single_points():
    """Tight groups far apart are decided by boxes alone, equal entries by the lower number."""
    random = np.random.default_rng(3)
    centres = random.integers(-2000, 2000, (8, 6, 8))
    points = np.stack([c[random.integers(0, 6, 1500)] + random.integers(-9, 9, (1500, 8)) for c in centres])
    books = np.concatenate([centres, centres[:, :1]], 1)
    trees = vector_codes.BoxTrees.over(points, vector_codes.LEAF)
    labels, numbers, sums = vector_codes.assign(trees, books)
    for t in range(8):
        expected = squared(points[t], books[t]).argmin(1)
        assert (labels[t] == expected[trees.places[t]]).all()
        assert (numbers[t] == np.bincount(expected, minlength=7)).all()
        assert all((sums[t, k] == points[t][expected == k].sum(0)).all() for k in range(7))


def test_vectors_beyond_exact_arithmetic_are_refused(spark):
    large = spark.createDataFrame([(1, [1e9] * 64, 1, None, None, None)], SCHEMA)
    with pytest.raises(Exception, match="must not exceed"):
        centroid_clusters.clusters_with_inertia(large).collect()
