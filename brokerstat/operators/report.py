"""The ingestion report: a total row followed by the top-k records.

Records are ``(at_timestamp STRING, target STRING, value DOUBLE)``.  The total
covers every record, before the top-k cut.  The report renames ``value`` to
``message_count`` (a sum or mean of per-second rates, not a count) and always
puts the total row first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerstat.operators.ranking import top_k_rows, with_global_position


def record_order():
    """Descending value, then target by code point, then timestamp as a number."""
    return [F.col("value").desc_nulls_last(), F.col("target").asc_nulls_last(),
            F.col("at_timestamp").cast("long").asc_nulls_last()]


def grand_total(records: DataFrame) -> DataFrame:
    """One row: the sum of every record value (0.0 if none) and the record count."""
    return records.agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
                       F.count(F.lit(1)).alias("n_records"))


def sort_by_value(records: DataFrame) -> DataFrame:
    """Every record with its 1-based place in :func:`record_order`."""
    ranked = with_global_position(records.select("at_timestamp", "target", "value"), record_order())
    return ranked.select("position", "at_timestamp", "target", "value")


def top_k(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` records of largest value, ties by smaller target then timestamp."""
    top = top_k_rows(records.select("at_timestamp", "target", "value"), record_order(), k)
    return top.select("position", "at_timestamp", "target", "value")


def total_row(records: DataFrame, label: str | None, as_of: int) -> DataFrame:
    """The summary row: ``as_of`` as a string, the label verbatim, the grand total.

    A missing label is the match-everything regex ``.*``, which is what a job
    without a topic filter reports on.
    """
    return records.agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("message_count")).select(
        F.lit(str(int(as_of))).alias("at_timestamp"),
        F.lit(".*" if label is None else label).cast("string").alias("target"), "message_count")


def union_total(total: DataFrame, top: DataFrame) -> DataFrame:
    """The total at position 0, then the top rows; ``value`` becomes ``message_count``."""
    head = total.select(F.lit(0).cast("int").alias("position"), "at_timestamp", "target",
                        "message_count")
    body = top.select("position", "at_timestamp", "target", F.col("value").alias("message_count"))
    # Both sides are tiny (1 and k rows): order them on one partition, no shuffle.
    return head.unionByName(body).coalesce(1).sortWithinPartitions("position")


def assemble_report(records: DataFrame, label: str | None, as_of: int, k: int = 20,
                    with_position: bool = False) -> DataFrame:
    """Total row first, then the top ``k`` records by descending value."""
    report = union_total(total_row(records, label, as_of), top_k(records, k))
    return report if with_position else report.drop("position")
