"""What the corpus operators share: the corpus tables, stored intermediate results, words."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.session import work_dir
from brokerstat.sources.tables import table_path

ARROW_TYPES = {
    "bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary()),
}
PUNCTUATION = ".,;:!?\"'()[]"
BATCH_BYTES = 4 << 20      # text that goes to a Python worker at once, one long text aside
SENT_ROWS = 2_000_000      # row numbers that may be sent to every executor (16 MB)
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared work folder and read it back, so that later steps
    neither recompute it nor depend on the executors that made it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Each row of ``docs`` as one struct ``doc`` beside a unique ``row``, stored so that the numbers
    stay.  Rows are then chosen by number: ids may be null or repeat."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), name)


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of :func:`numbered` ``rows`` but for those with the stored numbers ``dropped``.

    Up to SENT_ROWS numbers go to the tasks that read the texts, which then stay in place.  More
    are joined by a shuffle; the result is the same."""
    few = dropped.count() <= SENT_ROWS
    return rows.join(F.broadcast(dropped) if few else dropped, "row", "left_anti").select("doc.*")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time instead of Spark's 64, so that a worker's memory
    doesn't depend on their length.  A limit that the session sets itself stays."""
    if spark.conf.get(BATCH_SETTING) == "67108864b":
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def per_text(function: Callable[[str], tuple], fields: dict[str, str]) -> Callable[[str], Column]:
    """A column function that applies ``function`` to each text (null: empty) in Arrow batches and
    returns a struct of ``fields`` (name to SQL type)."""
    small_batches(SparkSession.active())
    types = [ARROW_TYPES[t] for t in fields.values()]

    def batch(texts: pa.Array) -> pa.Array:
        rows = [function(t.as_py() or "") for t in texts]
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], list(fields))

    return F.arrow_udf(batch, "struct<" + ",".join(f"{k}:{v}" for k, v in fields.items()) + ">")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: the fixed split into training and held-out rows."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % divisor


def labelled_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` labelled ids, chosen by hash; rows without id or label are left out."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    total = usable.count()
    if total > max_rows:
        usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(max_rows / total * (1 << 30)))
    return usable.dropDuplicates(["doc_id"])


class WordCodes(dict):
    """A word's 64-bit code, case and surrounding punctuation aside; remembers up to ``limit`` words."""

    def __init__(self, limit: int = 400_000, plain: bool = True):
        super().__init__()
        self.limit, self.plain = limit, plain

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        key = (word.lower().strip(PUNCTUATION) or word if self.plain else word).encode()
        # Of the length only the lowest six bits fit above the checksums.
        code = self[word] = (zlib.crc32(key) << 31) ^ zlib.adler32(key) ^ ((len(key) & 63) << 58)
        return code

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
