"""SimHash near-duplicates found by the generalised pigeonhole principle.

A text's 64-bit fingerprint has a bit set when over half of its word shingles' hashes have it.
Fingerprints within MAX_BITS bits are linked, and linked documents form groups.

To find the links, the 64 bits are dealt into partitions, correlated bits together.  If the allowed
distances t1..tm of the partitions sum to MAX_BITS - m + 1 (a partition left out counts as -1), any
linked pair agrees within t_i bits on some partition i.  The cheapest number of partitions and
distances is chosen by dynamic programming over candidate counts estimated from all fingerprints.
Equal fingerprints are handled once; a bucket of distinct fingerprints is compared in blocks of
bounded size, and yields only the links that join its groups.  No candidate is left out.

Null and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.llm.components import connected_components
from brokerstat.llm.corpus import corpus_table, numbered, per_text, stored, without

SHINGLE_WORDS = 3
MAX_BITS = 3
PARTITION_COUNTS = (2, 3, 4)
BLOCK_ROWS = 8192      # a larger bucket is compared block by block, each pair of blocks on its own
PROBE_COST = 20.0      # moving one probe through a shuffle, in pair comparisons


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined, hash64 = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(size, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([hash64(joined[a:b], 42) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def bit_groups(fingerprints: DataFrame, count: int, together: np.ndarray) -> list[int]:
    """``count`` masks of about equal width; each starts with the free bit most correlated with the
    others and takes the bits most correlated with it."""
    free, masks = set(range(64)), []
    for i in range(count):
        width = (64 * (i + 1)) // count - (64 * i) // count
        rest = sorted(free)
        chosen = [max(rest, key=lambda b: together[b, rest].sum())]
        while len(chosen) < width:
            chosen.append(max(free - set(chosen), key=lambda b: together[b, chosen].sum()))
        free -= set(chosen)
        masks.append(sum(1 << b for b in chosen))
    return masks


def correlations(fingerprints: DataFrame) -> np.ndarray:
    """Absolute correlation of every two bits over all fingerprints (64 x 64, zero diagonal)."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((65, 65))
        for batch in batches:
            bits = np.unpackbits(batch["fp"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = np.hstack([bits, np.ones((len(bits), 1))]).astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"i": np.repeat(np.arange(65), 65), "j": np.tile(np.arange(65), 65), "n": total.ravel()})

    rows = fingerprints.mapInPandas(moments, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((65, 65))
    table[rows["i"], rows["j"]] = rows["n"]
    n = max(table[64, 64], 1)
    mean = table[64, :64] / n
    cov = table[:64, :64] / n - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(cov), 1e-12))
    return np.abs(cov / np.outer(spread, spread)) * (1 - np.eye(64))


def allocate(pairs: list[float], rows: int, widths: list[int], total: int) -> tuple[float, list[int]]:
    """Distances per partition that sum to ``total`` at the least estimated cost.

    ``pairs``: fingerprint pairs equal on each partition.  A partition at distance t costs its
    candidates, estimated as if near values were as frequent as equal ones, and its probes.
    """
    def cost(i: int, t: int) -> float:
        near = sum(comb(widths[i], k) for k in range(t + 1)) if t >= 0 else 0
        return near * pairs[i] + PROBE_COST * rows * near

    best = {0: (0.0, [])}
    for i in range(len(pairs)):
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for t in range(-1, MAX_BITS + 1):
                option = (so_far + cost(i, t), chosen + [t])
                if spent + t not in step or option < step[spent + t]:
                    step[spent + t] = option
        best = step
    return best[total]


def probes(fingerprints: DataFrame, masks: list[int], distances: list[int]) -> DataFrame:
    """(part, key, fp, home): each fingerprint at its own key and at all keys within the distance."""
    parts = []
    for i, (mask, distance) in enumerate(zip(masks, distances)):
        flips = [0]
        for _ in range(max(distance, 0)):
            flips = sorted({f ^ (1 << b) for f in flips for b in range(64) if mask >> b & 1} | set(flips))
        if distance >= 0:
            signed = lambda x: x - (1 << 64) if x >> 63 else x
            own = F.col("fp").bitwiseAND(F.lit(signed(mask)))
            flip = F.explode(F.array(*[F.lit(signed(f)) for f in flips])) if len(flips) > 1 else F.lit(0).cast("bigint")
            parts.append(fingerprints.select("fp", own.alias("own"), flip.alias("flip")).select(
                F.lit(i).alias("part"), F.col("own").bitwiseXOR(F.col("flip")).alias("key"), "fp", (F.col("flip") == 0).alias("home")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of rows sorted by (part, key, pair), enough to join its groups."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        bucket = _bucket_numbers(rows)
        last = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        rest = rows.slice(last)
        yield from _links(rows.slice(0, last), bucket[:last])
    if rest is not None:
        yield from _links(rest, _bucket_numbers(rest))


def _bucket_numbers(rows: pa.Table) -> np.ndarray:
    columns = [rows[c].to_numpy() for c in ("part", "key", "pair")]
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.cumsum(np.concatenate([[0], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


def _links(rows: pa.Table, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
    fp, home = rows["fp"].to_numpy(), np.asarray(rows["home"])
    bits = fp.view(np.uint64)  # popcounts of signed numbers would be those of their magnitude
    group = np.arange(len(fp))

    def root(i: np.ndarray) -> np.ndarray:
        while True:
            up = group[i]
            if (up == i).all():
                return i
            i = up

    found, left, shift = [], np.arange(len(fp)), 0
    while True:
        shift += 1
        left = left[left + shift < len(fp)]
        left = left[bucket[left] == bucket[left + shift]]
        if not len(left):
            break
        right = left + shift
        near = (np.bitwise_count(bits[left] ^ bits[right]) <= MAX_BITS) & (home[left] | home[right])
        a, b = left[near], right[near]
        ra, rb = root(a), root(b)
        for i in np.flatnonzero(ra != rb):
            x, y = int(ra[i]), int(rb[i])
            while group[x] != x:
                x = int(group[x])
            while group[y] != y:
                y = int(group[y])
            if x != y:
                group[max(x, y)] = min(x, y)
                found.append((fp[a[i]], fp[b[i]]))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def blocks_of(rows: DataFrame) -> DataFrame:
    """Add ``pair``: buckets of over BLOCK_ROWS rows are split by hash into blocks, and every row
    goes to the pairs of blocks it belongs to, so any two rows of a bucket meet in a bounded group."""
    large = rows.groupBy("part", "key").count().where(F.col("count") > BLOCK_ROWS).select(
        "part", "key", F.ceil(2 * F.col("count") / BLOCK_ROWS).cast("int").alias("n"))
    rows = rows.join(large, ["part", "key"], "left").withColumn("n", F.coalesce("n", F.lit(1)))
    mine = F.pmod(F.xxhash64("fp"), F.col("n")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    return rows.withColumn("mine", mine).withColumn("other", other).select(
        "part", "key", (F.least("mine", "other") * F.col("n") + F.greatest("mine", "other")).cast("bigint").alias("pair"), "fp", "home")


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints within MAX_BITS bits; they join the same groups
    as all such pairs would."""
    together = correlations(fingerprints)
    plans = [(count, bit_groups(fingerprints, count, together)) for count in PARTITION_COUNTS]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.explode(F.array(*[
        F.struct(F.lit(count).alias("count"), F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(signed(mask))).alias("key"))
        for count, masks in plans for i, mask in enumerate(masks)]))
    equal = fingerprints.select(keys.alias("k")).groupBy("k.count", "k.part", "k.key").agg(F.count(F.lit(1)).alias("n"))
    equal = {(r["count"], r["part"]): (r["pairs"], r["rows"]) for r in equal.groupBy("count", "part").agg(
        F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs"), F.sum("n").alias("rows")).collect()}
    options = []
    for count, masks in plans:
        pairs, rows = zip(*[equal.get((count, i), (0.0, 0)) for i in range(count)])
        options.append((*allocate(list(pairs), rows[0], [m.bit_count() for m in masks], MAX_BITS - count + 1), masks))
    _, distances, masks = min(options)
    rows = blocks_of(probes(fingerprints, masks, distances))
    return rows.repartition("part", "key", "pair").sortWithinPartitions("part", "key", "pair").mapInArrow(
        bucket_links, "a bigint, b bigint")


def near_duplicate_rows(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (row, doc_id, text): its number, its fingerprint in hexadecimal, the
    smallest document id reachable over links, its own included, and whether the row stands for its
    group.  A null id comes last: it names a group only when all its ids are null."""
    prints = stored(docs.select("row", "doc_id", per_text(lambda t: (fingerprint(t),), {"fp": "bigint"})("text")["fp"].alias("fp")),
                    "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    distinct = stored(prints.groupBy("fp").agg(first.alias("first")), "distinct_fingerprints")
    groups = connected_components(near_links(distinct.select("fp"))).withColumnRenamed("node", "fp")
    member = distinct.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = stored(member.groupBy("root").agg(F.min("first").alias("first")), "first_documents")
    # Stored sides let adaptive execution split a group or a fingerprint that many of the rows share.
    named = stored(member.select("fp", "root").join(firsts, "root").drop("root"), "named_fingerprints")
    return prints.join(named, "fp").select(
        "row", "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicate_rows` of documents without numbers of their own: id, fingerprint, group."""
    numbers = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return near_duplicate_rows(numbers).drop("row", "kept")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, that of the smallest id, with its own columns."""
    rows = numbered(docs, "numbered_documents")
    return without(rows, stored(near_duplicate_rows(
        rows.select("row", "doc.doc_id", "doc.text")).where("not kept").select("row"), "near_copies"))


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_groups(corpus_table(spark, folder, "documents"))
