"""Ranking without funnelling rows through one task.

* :func:`with_global_position` numbers every row of a sorted frame.  The sort
  is a range shuffle; each partition then counts its rows, the per-partition
  offsets (one row per partition, so a proven small side) are broadcast back,
  and a row's position is its partition offset plus its index inside the
  partition.  The sorted frame is checkpointed first so both passes see the
  same partitions even if an executor is lost in between.
* :func:`top_k_per_group` keeps the first k rows per group with ``row_number``;
  Spark plans the limit per partition before the shuffle, so a hot group ships
  at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerstat.session import checkpoint_root

_LOCAL_BITS = 33


def with_global_position(df: DataFrame, order, name: str = "position") -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    # A row id as the last sort key: rows equal in every ordering column (which
    # rank in any order) still spread over the range partitions.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    tagged = tied.orderBy(*order, F.col("_tie")).drop("_tie") \
        .withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)) \
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int")) \
        .drop("_mid", "_part", "_local", "_offset")


def top_k_rows(df: DataFrame, order, k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (a bounded top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group, order, k: int, name: str = "position") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)
