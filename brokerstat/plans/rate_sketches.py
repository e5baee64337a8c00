"""Percentiles of topic rates for any period, from stored hourly sketches.

A sketch keeps a small sample of an hour's merged rates that answers quantiles within a known rank error.
Sketches merge, so the percentiles of a day, a month or any other range of hours come from one small
row per topic and hour, long after the raw samples are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.functions.timefmt import slot_of
from brokerstat.operators.samples import topic_slots
from brokerstat.plans.ingestion import SPAN_END
from brokerstat.plans.rollup_jobs import write_by_day
from brokerstat.session import work_dir
from brokerstat.sources.tables import samples as read_samples

HOUR = 3600
SHARES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def hourly_sketches(samples: DataFrame) -> DataFrame:
    """``topic, hour_start, n, rates``: one sketch of the merged message-in rate per topic and hour."""
    real = topic_slots(samples).where("value is not null")
    return real.groupBy("topic", slot_of("epoch", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value").alias("rates"))


def period_percentiles(sketches: DataFrame, start: int, end: int) -> DataFrame:
    """``topic, n, p50, p95, p99`` over the hours that begin in ``[start, end)``; both are full hours."""
    if start % HOUR or end % HOUR:
        raise ValueError("periods start and end at full hours")
    inside = sketches.where((F.col("hour_start") >= start) & (F.col("hour_start") < end))
    merged = inside.groupBy("topic").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("rates").alias("rates"))
    return merged.select("topic", "n", *[
        F.kll_sketch_get_quantile_double("rates", F.lit(share)).alias(name) for name, share in SHARES.items()])


def weekly_rate_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sketches by day, then read the span's last week from them."""
    stored = write_by_day(hourly_sketches(read_samples(spark, folder)), "hour_start", work_dir(spark, "rate_sketches"), spread="topic")
    return period_percentiles(stored, SPAN_END - 7 * 86400, SPAN_END)
