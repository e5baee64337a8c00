"""K-means clustering with the dimensions dealt over tasks.

Vectors are cut into blocks of columns, and so is every centroid.  A task that holds some columns of
many vectors needs only the same columns of the centroids, so neither long vectors nor many
centroids have to fit into one task.  Each round has two halves:

* column tasks compute exact partial distances to their centroid slices, and adding up the parts of
  a vector gives its nearest centroid;
* the choices go back to the column tasks, which add up their own columns for each centroid, and
  each slice is updated from its own sums alone.

Only vectors with the expected number of components take part, none of them null, NaN or infinite.
Repeated rows count as often as they occur, and ties go to the centroid with the smaller number.
With fewer vectors than centroids there are fewer centroids.  A null id starts no centroid while
there are others.  Without vectors there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.llm.corpus import corpus_table, stored
from brokerstat.llm.vectors import first_vectors, packed, row_blocks, unpacked, usable, whole_numbers

LENGTH = 64
CENTROIDS = 16
ROUNDS = 3
SCALE = 64
SEED = 1
SHARD_COLUMNS = 16

SHARDS = pa.schema({"chunk": pa.int64(), "shard": pa.int32(), "n": pa.int32(), "width": pa.int32(), "data": pa.binary(),
                    "ids": pa.list_(pa.int64())})
PARTIAL = pa.schema({"chunk": pa.int64(), "n": pa.int32(), "k": pa.int32(), "ids": pa.list_(pa.int64()), "partial": pa.binary()})
CHOSEN = pa.schema({"chunk": pa.int64(), "n": pa.int32(), "ids": pa.list_(pa.int64()), "clusters": pa.binary(),
                    "distances": pa.binary()})
SUMS = pa.schema({"shard": pa.int32(), "cluster": pa.int32(), "n": pa.int64(), "sums": pa.list_(pa.int64())})


def column_shards(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors cut into shards of columns; shard 0 carries the ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in row_blocks(batches, "vector"):
            parts = np.split(matrix, range(SHARD_COLUMNS, matrix.shape[1], SHARD_COLUMNS), axis=1)
            yield pa.RecordBatch.from_pylist([
                {"chunk": rows["row"][0].as_py(), "shard": i, "n": len(part), "width": part.shape[1], "data": packed(part),
                 "ids": None if i else rows["vec_id"].to_pylist()} for i, part in enumerate(parts)], SHARDS)

    return vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"), "vector").mapInArrow(
        cut, "chunk bigint, shard int, n int, width int, data binary, ids array<bigint>"
    ).repartitionByRange("shard", "chunk")  # a task holds many vectors of one shard


def nearest(shards: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each block's nearest centroids and squared distances: (chunk, n, ids, clusters, distances)."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = unpacked(row["data"], row["n"], row["width"])
                centres = np.array(row["slice"], np.int64).reshape(-1, row["width"])
                distances = np.stack([((part - centre) ** 2).sum(1) for centre in centres])
                yield pa.RecordBatch.from_pylist([{"chunk": row["chunk"], "n": row["n"], "k": len(centres), "ids": row["ids"],
                                                   "partial": packed(distances)}], PARTIAL)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                total = sum(unpacked(part, row["k"], row["n"]) for part in row["partials"])
                yield pa.RecordBatch.from_pylist([{"chunk": row["chunk"], "n": row["n"], "ids": row["ids"],
                                                   "clusters": packed(total.argmin(0)), "distances": packed(total.min(0))}], CHOSEN)

    slices = centroids.groupBy("shard").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("cluster", "place", "value"))), lambda c: c["value"]).alias("slice"))
    parts = shards.join(F.broadcast(slices), "shard").mapInArrow(  # all slices together are one set of centroids
        partial, "chunk bigint, n int, k int, ids array<bigint>, partial binary")
    return parts.groupBy("chunk", "n", "k").agg(
        F.first("ids", ignorenulls=True).alias("ids"), F.collect_list("partial").alias("partials")
    ).mapInArrow(choose, "chunk bigint, n int, ids array<bigint>, clusters binary, distances binary")


def updated(shards: DataFrame, centroids: DataFrame) -> DataFrame:
    """The centroids after one round: each the mean of its vectors, rounded down, or unchanged without any."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                part, clusters = unpacked(row["data"], row["n"], row["width"]), unpacked(row["clusters"], row["n"])
                for cluster in np.unique(clusters).tolist():
                    own = part[clusters == cluster]
                    total = sums.setdefault((row["shard"], cluster), [0, 0])
                    total[0] += len(own)
                    total[1] = total[1] + own.sum(0)
        yield pa.RecordBatch.from_pylist([{"shard": s, "cluster": c, "n": n, "sums": total.tolist()}
                                          for (s, c), (n, total) in sums.items()], SUMS)

    choices = nearest(shards, centroids).select("chunk", "clusters")
    sums = shards.join(choices, "chunk").select("shard", "n", "width", "data", "clusters").mapInArrow(
        add_up, "shard int, cluster int, n bigint, sums array<bigint>")
    totals = sums.select("shard", "cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy(
        "shard", "cluster", "place").agg(F.sum("part").alias("total"), F.sum("n").alias("n"))
    mean = F.expr("(total - pmod(total, n)) div n")
    return centroids.join(totals, ["shard", "cluster", "place"], "left").select(
        "shard", "cluster", "place", F.coalesce(mean, "value").alias("value"))


def clustered(vectors: DataFrame, length: int = LENGTH, count: int = CENTROIDS, rounds: int = ROUNDS,
              scale: int = SCALE, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors(vec_id, embedding)``; the first centroids are the vectors whose hashed ids are smallest.

    Returns (vec_id, cluster, distance) and the centroids (shard, cluster, place, value).
    """
    spark = vectors.sparkSession
    kept = vectors.where(usable("embedding", length)).select("vec_id", whole_numbers("embedding", scale).alias("vector"))
    start = first_vectors(kept, count, F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
    shards = stored(column_shards(kept), "column_shards")
    centroids = spark.createDataFrame(
        [(i // SHARD_COLUMNS, c, i % SHARD_COLUMNS, x) for c, vector in enumerate(start) for i, x in enumerate(vector)],
        "shard int, cluster int, place int, value bigint")
    for _ in range(rounds):
        centroids = stored(updated(shards, centroids), "centroids")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(unpacked(row["clusters"], row["n"]), pa.int32()),
                     pa.array(unpacked(row["distances"], row["n"]), pa.int64())], ["vec_id", "cluster", "distance"])

    return nearest(shards, centroids).mapInArrow(rows, "vec_id bigint, cluster int, distance bigint"), centroids


def clusters_with_inertia(vectors: DataFrame) -> DataFrame:
    """Every vector's cluster and squared distance, the sums of distances over its cluster and over
    all vectors, and the SHA-256 of its centroid."""
    assigned, centroids = clustered(vectors)
    assigned = stored(assigned, "assigned_vectors")
    prints = centroids.groupBy("cluster").agg(F.sha2(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("shard", "place", "value"))), lambda c: c["value"].cast("string")), ","), 256).alias("centroid_sha256"))
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    per_cluster = sums.join(F.broadcast(total)).join(prints, "cluster")  # one row of totals; one row per centroid
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return clusters_with_inertia(corpus_table(spark, folder, "embeddings"))
