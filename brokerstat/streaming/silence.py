"""Alerts for topics whose message-in values stop arriving, from the raw feed read as a stream.

A topic is silent while the greatest epoch among the values it has received is SILENCE seconds old or
older.  An alert is raised when that begins and cleared by the next value that is fresh.  Values count
when they arrive, so the feed has to come in the order of ``received_at``.

Every micro-batch writes a folder of its own with the alerts it raised or cleared, and one with each
topic's state: its greatest epoch and its open alert.  A batch starts from the state of the one
before, so a batch that is run again after a stop writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerstat.functions.paths import node, path_matches_glob
from brokerstat.operators.samples import topic_measure_pattern
from brokerstat.plans.store import complete_folders
from brokerstat.session import work_dir
from brokerstat.streaming.reports import samples_source
from brokerstat.streaming.store_stream import raw_sample_stream, run_to_end

SILENCE = 600
SECOND = 1_000_000        # times are microseconds
SPAN = SILENCE // 2 * SECOND
FILES = 8                 # a batch's alerts and states are few
STATE = "topic string, at long, epoch long, raised long, last_epoch long"
ALERTS = "topic string, raised long, last_epoch long, cleared long"


def message_values(raw: DataFrame) -> DataFrame:
    """``topic, at, epoch`` of every raw row; rows that are no message-in value only tell the time."""
    real = path_matches_glob(topic_measure_pattern()) & F.col("value").isNotNull() & ~F.isnan("value")
    return raw.select(F.when(real, node("path", 3)).alias("topic"), F.unix_micros("received_at").alias("at"),
                      F.when(real, F.col("epoch")).alias("epoch"))


def fresh_until() -> Column:
    return (F.col("epoch") + SILENCE) * SECOND


def fresh_times(values: DataFrame) -> DataFrame:
    """``topic, start, at, epoch``: the times in which values keep their topic from being silent, in few rows.

    A value does so from its arrival until it is too old.  Those that last beyond the span they arrive in
    join up there and give one row; the others give one for each epoch.
    """
    span = F.floor(F.col("at") / SPAN)
    lasts = fresh_until() >= (span + 1) * SPAN
    return values.groupBy("topic", F.when(lasts, span).alias("_span"), F.when(~lasts, F.col("epoch")).alias("_epoch")).agg(
        F.min("at").alias("start"), F.max("at").alias("at"), F.max("epoch").alias("epoch")).drop("_span", "_epoch")


def turning_points(state: DataFrame, values: DataFrame) -> DataFrame:
    """``topic, at, epoch, top, last_epoch, next``: where a topic's fresh times have a gap, and where they end.

    The gap lies between ``top`` and ``next``, which is null in a topic's last row.  ``at`` and ``epoch``
    are the latest arrival and the greatest epoch of all its values.
    """
    new = fresh_times(values).withColumns({"known": F.lit(False), "until": F.greatest("start", fresh_until()), "shown": F.col("epoch")})
    rows = new.unionByName(state.select(
        "topic", F.col("at").alias("start"), "at", "epoch", F.lit(True).alias("known"),
        F.coalesce("raised", fresh_until()).alias("until"), F.coalesce("last_epoch", "epoch").alias("shown")))
    topic = Window.partitionBy("topic")
    whole = rows.withColumns({"at": F.max("at").over(topic), "epoch": F.max("epoch").over(topic),
                              "first": F.min("start").over(topic), "seen": F.max("known").over(topic)})
    # A value that arrives too old counts only if it is a topic's first: the topic is silent from then on.
    kept = whole.where("known or until > start or (start = first and not seen)")
    order = topic.orderBy(F.col("known").desc(), "start", "shown")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return kept.select("topic", "at", "epoch", "known", F.max("until").over(so_far).alias("top"),
                       F.max("shown").over(so_far).alias("last_epoch"), F.lead("start").over(order).alias("next")).where(
        "next is null or next > top or known").drop("known")


def advance(points: DataFrame, clock: int) -> tuple[DataFrame, DataFrame]:
    """Alerts that a batch raises or clears, and each topic's state after it, from its turning points."""
    told = points.where("topic is not null")
    silent = F.col("top") <= clock
    alerts = told.where(silent).select("topic", F.col("top").alias("raised"), "last_epoch", F.col("next").alias("cleared"))
    after = told.where("next is null").select("topic", "at", "epoch", F.when(silent, F.col("top")).alias("raised"),
                                              F.when(silent, F.col("last_epoch")).alias("last_epoch"))
    return alerts, after


def start_silence_stream(spark: SparkSession, raw: DataFrame, base: str, available_now: bool = True) -> StreamingQuery:
    """Keep alerts current in ``base``; a restarted stream goes on where it stopped."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = [n for n in complete_folders(spark, f"{base}/state") if n < f"{batch_id:012d}"]
        state = spark.read.schema(STATE).parquet(f"{base}/state/{earlier[-1]}") if earlier else spark.createDataFrame([], STATE)
        # A row or two for each silence: kept, so that the batch is read once.
        points = turning_points(state, batch).persist()
        try:
            clock = points.agg(F.max("at")).first()[0]
            if clock is not None:
                alerts, after = advance(points, clock)
                alerts.coalesce(FILES).write.mode("overwrite").parquet(f"{base}/alerts/{batch_id:012d}")
                after.coalesce(FILES).write.mode("overwrite").parquet(f"{base}/state/{batch_id:012d}")
        finally:
            points.unpersist()

    writer = message_values(raw).writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{base}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def silence_alerts(spark: SparkSession, base: str) -> DataFrame:
    """All alerts so far: ``topic, raised_at, last_epoch, cleared_at``."""
    batches = complete_folders(spark, f"{base}/alerts")
    rows = spark.read.schema(ALERTS).parquet(*[f"{base}/alerts/{b}" for b in batches]) if batches else spark.createDataFrame([], ALERTS)
    latest = rows.groupBy("topic", "raised").agg(F.max("last_epoch").alias("last_epoch"), F.min("cleared").alias("cleared"))
    # Values that arrive at one moment in two batches may clear an alert when it begins: that is none.
    return latest.where("cleared is null or cleared > raised").select(
        "topic", F.timestamp_micros("raised").alias("raised_at"), "last_epoch", F.timestamp_micros("cleared").alias("cleared_at"))


def silence_alerts_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "silence_alerts_stream")
    run_to_end(start_silence_stream(spark, raw_sample_stream(spark, samples_source(folder)), base))
    return silence_alerts(spark, base)
