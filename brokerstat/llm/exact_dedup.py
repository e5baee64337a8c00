"""Exact de-duplication by content-defined chunks.

A text is cut where its own bytes say so, so equal stretches give equal chunks.  Each chunk gets a
64-bit identifier, and a text becomes its recipe: the ordered list of identifiers.  Identifiers are
verified against the chunks' SHA-256 digests; should two different chunks ever share one, all
recipes use the digests instead.  Texts are equal when their recipes are, so groups of long
documents are found by shuffling short lists; the text itself never moves.

Of equal texts the row with the largest id stays (a null id only if there is no other; of repeated
rows one).  A null text equals an empty one.
"""

from __future__ import annotations

import hashlib
import re

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.llm.corpus import corpus_table, numbered, per_text, stored, without

MIN_CHUNK = 512
# Where a chunk may end: white space or punctuation before a byte of a small set, about once in
# 1,500 bytes of prose.  Only nearby bytes decide, so an insertion moves few cuts.
CUT = re.compile(rb"[\x00-\x2f][\x00-\xff]{2}(?=[bkpvBKPV\x80-\x8f][aou\x90-\x9f])")
MAX_CHUNK = 16384


def chunks(data: bytes) -> list[bytes]:
    """Cut ``data`` into chunks of MIN_CHUNK to MAX_CHUNK bytes (the last may be shorter)."""
    out, start = [], 0
    while start < len(data):
        cut = CUT.search(data, start + MIN_CHUNK, start + MAX_CHUNK)
        end = cut.end() if cut else min(start + MAX_CHUNK, len(data))
        out.append(data[start:end])
        start = end
    return out


RECIPE = {"sha256": "string", "ids": "array<bigint>", "digests": "array<binary>"}


def recipe(text: str) -> tuple[str, list[int], list[bytes]]:
    data = text.encode()
    parts = chunks(data)
    return (hashlib.sha256(data).hexdigest(),
            [xxhash.xxh3_64_intdigest(c) - (1 << 63) for c in parts],
            [hashlib.sha256(c).digest() for c in parts])


def identifiers_hold(recipes: DataFrame) -> bool:
    """Whether every identifier stands for one chunk only."""
    pairs = recipes.select(F.explode(F.arrays_zip("ids", "digests")).alias("c")).select("c.ids", "c.digests")
    clashes = pairs.groupBy("ids").agg(F.min(F.hex("digests")).alias("a"), F.max(F.hex("digests")).alias("b"))
    return clashes.where("a <> b").isEmpty()


def duplicate_rows(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (row, doc_id, text): its number, the id that stays for its text,
    the number of rows with that text, whether this row stays, and the text's SHA-256."""
    recipes = stored(docs.select("doc_id", "row", per_text(recipe, RECIPE)("text").alias("r")).select(
        "doc_id", "row", "r.sha256", "r.ids", "r.digests"), "recipes")
    listed = "ids" if identifiers_hold(recipes) else "digests"
    rows = recipes.select("doc_id", "row", "sha256", F.col(listed).alias("recipe"))
    # Stored groups let adaptive execution split a text that many of the rows share.
    groups = stored(rows.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("stays"),
                                               F.count(F.lit(1)).alias("group_size")), "text_groups")
    return rows.join(groups, "recipe").select(
        "row", "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), F.col("sha256").alias("text_sha256"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """:func:`duplicate_rows` of documents without numbers of their own."""
    return duplicate_rows(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))).drop("row")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each distinct text, with its own columns."""
    rows = numbered(docs, "numbered_documents")
    return without(rows, stored(duplicate_rows(
        rows.select("row", "doc.doc_id", "doc.text")).where("not kept").select("row"), "copies"))


def duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_groups(corpus_table(spark, folder, "documents"))
