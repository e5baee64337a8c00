"""Which broker leads what: traffic that moved between brokers, and a plan that evens out their load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerstat.functions.paths import node
from brokerstat.functions.timefmt import slot_of, slot_range_filter
from brokerstat.operators.catalog import live_catalog
from brokerstat.operators.ranking import with_global_position
from brokerstat.operators.samples import clean_samples, path_glob_filter, topic_measure_pattern
from brokerstat.plans.catalog_jobs import MESSAGES_IN_PATH
from brokerstat.plans.ingestion import SPAN_END
from brokerstat.sources.tables import read_table
from brokerstat.sources.tables import samples as read_samples

HOUR = 3600
LEAST_SHARE = 0.1  # of a topic's traffic that counts as a move


def leader_moves(samples: DataFrame) -> DataFrame:
    """Hours in which a topic's traffic went from one broker to another.

    A broker's rate is its mean over an hour.  The broker that fell most and the one that rose most
    make a move when the smaller of both changes is a tenth of the topic's earlier traffic or more.
    A dip or rise without a counterpart is none.
    """
    rates = clean_samples(path_glob_filter(samples, topic_measure_pattern())).where("value is not null").groupBy(
        node("path", 3).alias("topic"), node("path", 1).alias("host"), slot_of("epoch", HOUR).alias("hour_start")).agg(
        F.avg("value").alias("rate"))
    # Every rate counts for its own hour and against the next one: no join of hours.
    sides = rates.select("topic", "host", "hour_start", "rate", F.lit(0.0).alias("before")).unionByName(
        rates.select("topic", "host", F.col("hour_start") + HOUR, F.lit(0.0), "rate").toDF("topic", "host", "hour_start", "rate", "before"))
    changes = sides.groupBy("topic", "hour_start", "host").agg(F.sum("rate").alias("rate"), F.sum("before").alias("before")) \
        .withColumn("change", F.col("rate") - F.col("before"))
    hours = changes.groupBy("topic", "hour_start").agg(
        F.min(F.struct("change", "host")).alias("fell"), F.min(F.struct((-F.col("change")).alias("change"), "host")).alias("rose"),
        F.sum("before").alias("prev_rate"))
    moved = hours.withColumn("moved_rate", F.least(-F.col("fell.change"), -F.col("rose.change")))
    return moved.where((F.col("moved_rate") > 0) & (F.col("moved_rate") >= LEAST_SHARE * F.col("prev_rate"))).select(
        "topic", "hour_start", F.col("fell.host").alias("from_host"), F.col("rose.host").alias("to_host"), "moved_rate", "prev_rate")


def leader_moves_job(spark: SparkSession, folder: str) -> DataFrame:
    return leader_moves(read_samples(spark, folder))


def leader_balance_plan(samples: DataFrame, live: DataFrame, as_of: int, lookback: int = 86400) -> DataFrame:
    """A leading broker for every partition of the live topics, so that brokers share the messages evenly.

    Partitions are ordered by their rate and dealt to the brokers back and forth.  Then no two
    brokers' loads differ by more than the largest partition's rate.  Brokers are the hosts that
    reported in the ``lookback``; without any, ``host`` is null.
    """
    rows = samples.where(F.col("path").startswith("servers.") & F.col("path").rlike(MESSAGES_IN_PATH)
                         & slot_range_filter(as_of - lookback + 1, as_of))
    values = clean_samples(rows).where("value is not null").select(
        F.regexp_extract("path", MESSAGES_IN_PATH, 1).alias("topic"), node("path", 1).alias("host"), "epoch", "value")
    rates = values.groupBy("topic", "epoch").agg(F.sum("value").alias("value")).groupBy("topic").agg(F.avg("value").alias("rate"))
    # One row per broker; their number is needed to deal.
    brokers = values.select("host").distinct().select("host", (F.row_number().over(Window.orderBy("host")) - 1).alias("turn"),
                                                      F.count(F.lit(1)).over(Window.partitionBy()).alias("brokers"))
    partitions = live.where("partitions > 0").join(rates, "topic", "left").select(
        "topic_id", "topic", F.explode(F.sequence(F.lit(0), F.col("partitions") - 1)).alias("partition"),
        (F.coalesce("rate", F.lit(0.0)) / F.col("partitions")).alias("partition_rate"))
    dealt = with_global_position(partitions, [F.col("partition_rate").desc(), F.col("topic_id"), F.col("partition")], "place") \
        .join(F.broadcast(brokers.select("brokers").limit(1)), how="left").withColumn("place", F.col("place") - 1)
    there, back = F.pmod("place", "brokers"), F.col("brokers") - 1 - F.pmod("place", "brokers")
    turn = F.when(F.floor(F.col("place") / F.col("brokers")) % 2 == 0, there).otherwise(back)
    return dealt.withColumn("turn", turn.cast("int")).join(F.broadcast(brokers.select("turn", "host")), "turn", "left").select(
        "topic_id", "topic", "partition", "partition_rate", "host")


def leader_balance_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    live = live_catalog(read_table(spark, folder, "broker_topics"), read_table(spark, folder, "topic_changes"))
    return leader_balance_plan(read_samples(spark, folder), live, SPAN_END)


LEADER_MOVES_SQL = r"""
WITH one AS (
  SELECT path, epoch - epoch % 60 AS slot, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM metric_samples
  WHERE regexp_full_match(path, 'servers\.[^.]*\.KafkaBrokerTopicMetrics\.[^.]*\.MessagesInPerSec\.OneMinuteRate')
  QUALIFY row_number() OVER (PARTITION BY path, slot ORDER BY received_at DESC,
                             value IS NULL OR isnan(value), value DESC) = 1),
r AS (
  SELECT split_part(path, '.', 4) AS topic, split_part(path, '.', 2) AS host, slot - slot % 3600 AS h, avg(value) AS rate
  FROM one WHERE value IS NOT NULL GROUP BY ALL),
c AS (
  SELECT coalesce(a.topic, b.topic) AS topic, coalesce(a.host, b.host) AS host, coalesce(a.h, b.h + 3600) AS h,
         coalesce(b.rate, 0) AS before, coalesce(a.rate, 0) - coalesce(b.rate, 0) AS change
  FROM r a FULL JOIN r b ON a.topic = b.topic AND a.host = b.host AND a.h = b.h + 3600),
m AS (
  SELECT topic, h, first(host ORDER BY change, host) AS from_host, first(host ORDER BY change DESC, host) AS to_host,
         least(-min(change), max(change)) AS moved, sum(before) AS prev
  FROM c GROUP BY ALL)
SELECT topic, h AS hour_start, from_host, to_host, moved AS moved_rate, prev AS prev_rate
FROM m WHERE moved > 0 AND moved >= 0.1 * prev
"""
