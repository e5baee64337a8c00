"""Removing long repeated passages, byte by byte.

A byte goes when a string of LENGTH bytes that covers it also starts anywhere else, in another
document or the same one.  All starts are judged on the input.

Every such string has an anchor: the place of its smallest hashed GRAM-byte gram.  Neighbouring
starts share anchors, so each document becomes runs of starts with one anchor.  Equal strings have
equal anchors, which sorts out most runs by hashes alone: those whose anchor occurs once hold nothing
repeated, and those that occur as a whole elsewhere are repeated entirely.  The rest, runs that share
an anchor with different text around it, meet by anchor and are compared by their suffixes:
suffixes smaller than their successor are sorted directly, all others follow by scanning the buckets
of first bytes in order, and neighbours with a common prefix of LENGTH bytes are repeats.
Equal runs are collapsed before they meet.  An anchor with more than MAX_RUNS different runs doesn't fit
a task: its runs are split by the text around it until each part does, and the parts are sorted alike.

Null texts are empty.  Repeated rows are copies of each other.  Rows are told apart by a hash of id
and text together, so different texts may share an id or have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.llm.corpus import corpus_table, stored

LENGTH = 200
GRAM = 50
MAX_RUNS = 20_000          # different runs of one anchor that are compared in one task
SORT_BYTES = 1 << 18       # text sorted at a time, unless one anchor has more

BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each GRAM bytes, built up from hashes of 1, 2, 4, ... bytes."""
    power = lambda k: np.uint64(pow(int(BASE), k, 1 << 64))
    doubled, size, out, done = BYTE_CODES[data], 1, None, 0
    for bit in range(GRAM.bit_length()):
        if GRAM >> bit & 1:
            if out is None:
                out, done = doubled, size
            else:
                n = len(doubled) - done
                out, done = out[:n] * power(size) + doubled[done:], done + size
        n = len(doubled) - size
        doubled, size = doubled[:n] * power(size) + doubled[size:], 2 * size
        if size > GRAM:
            break
    out = out[:len(data) - GRAM + 1]
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def anchor_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose strings share their smallest gram: (anchor hash, first start, starts)."""
    starts = len(data) - LENGTH + 1
    if starts < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, width = gram_hashes(np.frombuffer(data, np.uint8)), LENGTH - GRAM + 1
    # Smallest of each window: blocks of one window's width, minima running forwards and backwards.
    blocks = np.concatenate([grams, np.full(-len(grams) % width, ~np.uint64(0))]).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    smallest = np.minimum(backward[:starts], forward[width - 1:width - 1 + starts])
    # A run ends where the smallest gram changes or leaves the window (the same gram may follow again).
    ends = (smallest[1:] != smallest[:-1]) | (grams[:starts - 1] == smallest[:-1])
    first = np.concatenate([[0], np.flatnonzero(ends) + 1])
    return smallest[first].view(np.int64), first, np.diff(first, append=starts)


def sorted_suffixes(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in the order of their first LENGTH bytes, by two-stage sorting."""
    n = len(data)
    # A suffix is smaller than its successor if its first different byte is; runs of one byte follow their end.
    ends = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    rises = np.append(data[ends[:-1] + 1] > data[ends[:-1]], False)
    small = np.repeat(rises, np.diff(ends, prepend=-1))
    text, starts = data.tobytes(), np.flatnonzero(small)
    direct = np.array(sorted(starts.tolist(), key=lambda i: text[i:i + LENGTH]), np.int64)
    bounds = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))  # what precedes the end of the text
    out = []
    for byte in range(256):
        induced = waiting[byte]
        for part in induced:  # grows while runs of this byte are walked backwards
            before = part[part > 0] - 1
            before = before[data[before] == byte]
            if len(before):
                induced.append(before)
        bucket = np.concatenate([*induced, direct[bounds[byte]:bounds[byte + 1]]])
        before = bucket[bucket > 0] - 1
        keys = data[before]
        before, keys = before[keys > byte], keys[keys > byte]
        order = np.argsort(keys, kind="stable")
        before, keys = before[order], keys[order]
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting[data[part[0]]].append(part)
        out.append(bucket)
    return np.concatenate(out).astype(np.int64)


def repeated_starts(data: np.ndarray, owned: np.ndarray) -> np.ndarray:
    """Of the starts marked ``owned``, those whose LENGTH bytes are at another owned start as well."""
    order = sorted_suffixes(data)
    order = order[owned[order]]
    left, right = order[:-1], order[1:]
    same = np.arange(len(left))
    words = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    for depth in range(0, LENGTH, 8):  # neighbours' common prefixes, eight bytes at a time
        depth = min(depth, LENGTH - 8)
        same = same[words[left[same] + depth] == words[right[same] + depth]]
    found = np.zeros(len(data), bool)
    found[left[same]] = found[right[same]] = True
    return found


def spans_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def find_runs(docs: DataFrame) -> DataFrame:
    """(anchor, content, key, start, starts): every run, with a hash of all bytes its strings cover."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for key, text in zip(batch["key"], batch["text"]):
                data = (text or "").encode()
                anchor, start, starts = anchor_runs(data)
                content = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in
                           zip(start.tolist(), (start + starts + LENGTH - 1).tolist())]
                parts.append((anchor, np.array(content, np.uint64).view(np.int64), np.full(len(start), key), start, starts))
            columns = [np.concatenate(c) for c in zip(*parts)]
            yield pd.DataFrame(dict(zip(("anchor", "content", "key", "start", "starts"), columns)))

    return docs.select(document_key().alias("key"), "text").mapInPandas(
        runs, "anchor bigint, content bigint, key bigint, start int, starts int")


def cut_runs(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted runs (anchor, content, times, key, start, starts)."""
    by_document = wanted.groupBy("key").agg(F.collect_list(F.struct(
        "anchor", "content", "times", "start", "starts", "large")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, runs in zip(batch["key"], batch["text"], batch["runs"]):
                data = text.encode()
                rows += [(r["anchor"], r["content"], r["times"], key, r["start"], r["starts"], r["large"],
                          data[r["start"]:r["start"] + r["starts"] + LENGTH - 1]) for r in runs]
            yield pd.DataFrame(rows, columns=["anchor", "content", "times", "key", "start", "starts", "large", "bytes"])

    texts = docs.select(document_key().alias("key"), "text").where("octet_length(text) >= " + str(LENGTH))
    return texts.join(by_document, "key").mapInPandas(
        cut, "anchor bigint, content bigint, times bigint, key bigint, start int, starts int, large boolean, bytes binary")


def compare_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated starts of rows sorted by anchor; an anchor's rows are always compared together."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 2000):
            part = batch.iloc[start:start + 2000]
            held.append(part)
            size += part["bytes"].str.len().sum()
            if size >= SORT_BYTES:
                rows = pd.concat(held, ignore_index=True)
                cut = int(np.searchsorted(rows["anchor"], rows["anchor"].iloc[-1]))
                if cut:
                    yield _compared(rows.iloc[:cut])
                held = [rows.iloc[cut:]]
                size = held[0]["bytes"].str.len().sum()
    if held:
        yield _compared(pd.concat(held, ignore_index=True))


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates(["anchor", "content"])
    if not len(rows):
        return pd.DataFrame({"key": [], "first": [], "last": []}).astype("int64")
    data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    begins = np.concatenate([[0], np.cumsum(rows["bytes"].str.len())])[:-1]
    owned = np.zeros(len(data) + 1, np.int8)
    np.add.at(owned, begins, 1)
    np.add.at(owned, begins + rows["starts"].to_numpy(), -1)
    found = repeated_starts(data, np.cumsum(owned[:-1]).astype(bool))
    first, end = spans_of(found)
    row = np.searchsorted(begins, first, "right") - 1
    single = rows["times"].to_numpy()[row] == 1  # the others are repeated as a whole
    first, end, row = first[single], end[single], row[single]
    shift = rows["start"].to_numpy()[row] - begins[row]
    return pd.DataFrame({"key": rows["key"].to_numpy()[row], "first": first + shift, "last": end - 1 + shift})


def split_runs(runs: DataFrame) -> DataFrame:
    """Each run cut in two, with more of the text around its anchor as the new anchor.

    All strings of a run hold the anchor's bytes.  Those that reach further to its left share half of the
    remaining bytes there, the others share as many to its right.  Equal strings stay together, and after
    at most eight cuts an anchor is as long as the strings, so that its runs are all equal.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                data, at, size = r.bytes, r.at, r.size
                if at < 0:  # the first gram with the anchor's hash
                    grams = gram_hashes(np.frombuffer(data, np.uint8)).view(np.int64)
                    at, size = int(np.flatnonzero(grams == r.anchor)[0]), GRAM
                half = (LENGTH - size + 1) // 2
                middle = min(max(at - half + 1, 0), r.starts)  # starts before it reach half the bytes to the left
                right = LENGTH - size - half + 1
                for side, first, end, core, length in ((b"<", 0, middle, at - half, size + half),
                                                       (b">", middle, r.starts, at, size + right)):
                    if first < end:
                        part = data[first:end + LENGTH - 1]
                        codes = [xxhash.xxh3_64_intdigest(side + data[core:core + length]), xxhash.xxh3_64_intdigest(part)]
                        anchor, content = np.array(codes, np.uint64).view(np.int64).tolist()
                        rows.append((anchor, content, r.times, r.key, r.start + first, end - first, core - first, length, part))
            yield pd.DataFrame(rows, columns=["anchor", "content", "times", "key", "start", "starts", "at", "size", "bytes"])

    return runs.mapInPandas(split, "anchor bigint, content bigint, times bigint, key bigint, start int, starts int, "
                                   "at int, size int, bytes binary")


def whole_spans(runs: DataFrame, kinds: DataFrame) -> DataFrame:
    """The spans of runs that occur elsewhere as a whole."""
    last = F.col("start") + F.col("starts") - 1
    return runs.join(kinds.where("times > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "key", F.col("start").cast("bigint").alias("first"), last.cast("bigint").alias("last"))


def mixed_anchors(kinds: DataFrame) -> DataFrame:
    """Anchors with different runs, of which one at least occurs once: (anchor, large)."""
    return kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("times").alias("fewest")).where(
        "kinds > 1 and fewest = 1").select("anchor", (F.col("kinds") > MAX_RUNS).alias("large"))


def compared_spans(runs: DataFrame) -> DataFrame:
    """Repeated starts of runs that occur once, found by sorting the runs of each anchor."""
    return runs.where("not large").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        compare_runs, "key bigint, first bigint, last bigint")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(key, first, last): first to last start of strings that occur elsewhere as well."""
    runs = stored(find_runs(docs), "runs")
    kinds = stored(runs.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), *[F.first(c).alias(c) for c in ("key", "start", "starts")]), "run_kinds")
    wanted = stored(cut_runs(docs, kinds.join(mixed_anchors(kinds), "anchor")), "run_bytes")
    spans = whole_spans(runs, kinds).union(compared_spans(wanted))
    large = wanted.where("large").dropDuplicates(["anchor", "content"]).withColumns({"at": F.lit(-1), "size": F.lit(0)})
    while not large.isEmpty():
        parts = stored(split_runs(large), "run_parts")
        kinds = stored(parts.groupBy("anchor", "content").agg(F.sum("times").alias("times"), *[
            F.first(c).alias(c) for c in ("key", "start", "starts", "at", "size", "bytes")]), "part_kinds")
        wanted = stored(kinds.join(mixed_anchors(kinds), "anchor"), "part_bytes")
        spans = spans.union(whole_spans(parts.where("times = 1"), kinds)).union(compared_spans(wanted))
        large = wanted.where("large")
    return spans


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the text's bytes, removed bytes and runs, and the bytes kept."""
    spans = repeated_spans(docs).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data, first, end = (text or "").encode(), np.zeros(0, int), np.zeros(0, int)
                if spans is not None:
                    edges = np.zeros(len(data) + 1, np.int32)
                    np.add.at(edges, [min(s["first"], len(data)) for s in spans], 1)
                    np.add.at(edges, [min(s["last"] + LENGTH, len(data)) for s in spans], -1)
                    first, end = spans_of(np.cumsum(edges[:-1]) > 0)
                edges = [0, *np.column_stack([first, end]).ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(first), kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    texts = docs.select("doc_id", document_key().alias("key"), "text")
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInPandas(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document, with the SHA-256 of the bytes that stay."""
    cleaned = without_repeats(corpus_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
