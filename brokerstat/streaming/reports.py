"""Streaming jobs: clean-store ingest, five-minute topic rates, hourly reports.

All three share :mod:`brokerstat.streaming.store_stream`.  The last two keep
an unvalidated latest-delivery table of the message-in rates (NaN as a gap, as
the reports define it) and add a refresher that recomputes the touched hours of their output table from
it, so late rows (hours or days late) update the windows they belong to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.functions.timefmt import slot_of, utc_day
from brokerstat.operators.ranking import top_k_per_group
from brokerstat.operators.samples import merged_slots, path_glob_filter, topic_measure_pattern
from brokerstat.plans.ingestion import DEFAULT_REGEX
from brokerstat.plans.rollup_jobs import merged_slots_sql
from brokerstat.plans.store import hour_of, read_quarantine, read_store
from brokerstat.session import work_dir
from brokerstat.streaming.store_stream import (SampleTable, overwrite_partitions, raw_sample_stream,
                                               run_to_end, start_store_stream)

MESSAGES_IN = topic_measure_pattern("MessagesInPerSec", "OneMinuteRate")


def topic_windows(store_rows: DataFrame, width: int = 300, few_repeats: bool = False) -> DataFrame:
    """Per topic and window: total, present slots and peak of the merged rate."""
    slots = merged_slots(store_rows, MESSAGES_IN, few_repeats=few_repeats)
    return slots.groupBy(F.col("target").alias("topic"),
                         slot_of("epoch", width).alias("window_start")).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_rate"),
        F.count(F.lit(1)).cast("int").alias("n_slots"), F.max("value").alias("max_rate"))


def hourly_reports(store_rows: DataFrame, regex: str = DEFAULT_REGEX, k: int = 20,
                   few_repeats: bool = False) -> DataFrame:
    """Per hour window: a total row and the top-k topics by summed merged rate."""
    slots = merged_slots(store_rows, MESSAGES_IN, regex, few_repeats=few_repeats)
    records = slots.groupBy(slot_of("epoch", 3600).alias("window_start"), "series", "target").agg(
        F.max("epoch").cast("string").alias("at_timestamp"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))
    totals = records.groupBy("window_start").agg(F.sum("value").alias("message_count")).select(
        "window_start", F.lit(0).alias("position"),
        (F.col("window_start") + 3600).cast("string").alias("at_timestamp"),
        F.lit(regex).alias("target"), "message_count")
    top = top_k_per_group(records, ["window_start"], [F.col("value").desc(), F.col("target")], k) \
        .select("window_start", "position", "at_timestamp", "target",
                F.col("value").alias("message_count"))
    return totals.unionByName(top).withColumn("position", F.col("position").cast("int"))


def _refresher(builder, out_path: str, time_col: str):
    def refresh(rows: DataFrame) -> None:
        result = builder(rows.select("path", "epoch", "value", "received_at"), few_repeats=True) \
            .withColumn("day", utc_day(time_col)) \
            .withColumn("hour", hour_of(time_col))
        overwrite_partitions(result, out_path, f"{out_path}-stage/{uuid.uuid4().hex}")
    return refresh


def stream_samples_ingest(spark: SparkSession, source_dir: str, base: str,
                          glob: str = "*.parquet") -> None:
    """Take in all waiting files, then compact, so that ``base/store`` is complete."""
    table = SampleTable(spark, base)
    run_to_end(start_store_stream(table, raw_sample_stream(spark, source_dir, glob)))
    table.compact()


def _stream_derived(spark: SparkSession, source_dir: str, base: str, glob: str, builder, name: str) -> str:
    out = f"{base}/{name}"
    rates = path_glob_filter(raw_sample_stream(spark, source_dir, glob), MESSAGES_IN)
    run_to_end(start_store_stream(SampleTable(spark, base, validate=False), rates,
                                  (_refresher(builder, out, "window_start"),)))
    return out


def stream_topic_rates(spark: SparkSession, source_dir: str, base: str,
                       glob: str = "*.parquet") -> str:
    return _stream_derived(spark, source_dir, base, glob, topic_windows, "topic_rates")


def stream_hourly_reports(spark: SparkSession, source_dir: str, base: str,
                          glob: str = "*.parquet") -> str:
    return _stream_derived(spark, source_dir, base, glob, hourly_reports, "hourly_reports")


def _table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("day", "hour")


def samples_source(folder: str) -> str:
    """The samples table as a stream source.  Braces make the path a pattern, which a stream
    accepts for a single file as well as for a folder of part files."""
    return f"{folder.rstrip('/')}/{{metric_samples.parquet}}"


def samples_stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "samples_stream_ingest")
    stream_samples_ingest(spark, samples_source(folder), base)
    return read_store(spark, f"{base}/store")


def samples_stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return read_quarantine(spark, f"{base}/quarantine").drop("batch")


def topic_rates_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "topic_rates_stream")
    return _table(spark, stream_topic_rates(spark, samples_source(folder), base))


def windowed_ingestion_report_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "windowed_ingestion_report_stream")
    return _table(spark, stream_hourly_reports(spark, samples_source(folder), base)) \
        .select("window_start", "position", "at_timestamp", "target", "message_count")


__all__ = ["hourly_reports", "samples_stream_ingest_job", "stream_hourly_reports",
           "stream_samples_ingest", "stream_topic_rates", "topic_rates_stream_job", "topic_windows",
           "windowed_ingestion_report_stream_job"]


def _merged(regex=None):
    return merged_slots_sql(("MessagesInPerSec",), regex)


TOPIC_RATES_STREAM_SQL = "WITH" + _merged() + """
SELECT topic, slot - slot % 300 AS window_start, coalesce(sum(value), 0) AS total_rate,
       CAST(count(*) AS INTEGER) AS n_slots, max(value) AS max_rate
FROM merged GROUP BY ALL
"""

WINDOWED_INGESTION_REPORT_STREAM_SQL = "WITH" + _merged("app_in_.*") + """,
rec AS (SELECT slot - slot % 3600 AS window_start, topic, CAST(max(slot) AS VARCHAR) AS ts,
               coalesce(sum(value), 0) AS v FROM merged GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY v DESC, topic) AS pos
           FROM rec)
SELECT window_start, 0 AS position, CAST(window_start + 3600 AS VARCHAR) AS at_timestamp,
       'app_in_.*' AS target, sum(v) AS message_count
FROM rec GROUP BY window_start
UNION ALL
SELECT window_start, CAST(pos AS INTEGER), ts, topic, v FROM ranked WHERE pos <= 20
"""
