"""What a topic's traffic did before and after changes of its partitions or retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerstat.operators.catalog import catalog_history
from brokerstat.operators.samples import clean_samples
from brokerstat.plans.catalog_jobs import MESSAGES_IN_PATH, TOPIC_CATALOG_HISTORY_SQL
from brokerstat.sources.tables import read_table
from brokerstat.sources.tables import samples as read_samples


def catalog_change_effects(samples: DataFrame, history: DataFrame) -> DataFrame:
    """One row per version of a topic that takes over from another, with the mean merged message-in
    rate while each of them held.  ``history`` is the versioned catalog."""
    rows = samples.where(F.col("path").startswith("servers.") & F.col("path").rlike(MESSAGES_IN_PATH))
    slots = clean_samples(rows).where("value is not null").groupBy(
        F.regexp_extract("path", MESSAGES_IN_PATH, 1).alias("topic"), "epoch").agg(F.sum("value").alias("value"))
    # A topic has one slot a minute at most and few versions, so slots meet only their own topic's.
    at = F.timestamp_seconds("epoch")
    held = (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    rates = slots.join(history.select("topic_id", "topic", "valid_from", "valid_to"), "topic").where(held).groupBy(
        "topic_id", "valid_from").agg(F.avg("value").alias("rate"))
    version = F.struct("partitions", "retention_ms", "rate", "valid_to")
    order = Window.partitionBy("topic_id").orderBy(F.col("valid_from"), F.col("valid_to").asc_nulls_last())
    # No slot lies in a version that ended when it began, so it has no rate.
    ended = F.col("valid_from").eqNullSafe(F.col("valid_to"))
    pairs = history.join(rates, ["topic_id", "valid_from"], "left").withColumn("rate", F.when(~ended, F.col("rate"))) \
        .withColumn("earlier", F.lag(version).over(order)).where(F.col("earlier.valid_to") == F.col("valid_from"))
    before, after = F.col("earlier.rate"), F.col("rate")
    return pairs.select(
        "topic_id", "topic", F.col("valid_from").alias("changed_at"),
        F.col("earlier.partitions").alias("partitions_before"), F.col("partitions").alias("partitions_after"),
        F.col("earlier.retention_ms").alias("retention_ms_before"), F.col("retention_ms").alias("retention_ms_after"),
        before.alias("rate_before"), after.alias("rate_after"), F.when(before != 0, after / before - 1).alias("change_ratio"))


def catalog_change_effects_job(spark: SparkSession, folder: str) -> DataFrame:
    history = catalog_history(read_table(spark, folder, "broker_topics"), read_table(spark, folder, "topic_changes"))
    return catalog_change_effects(read_samples(spark, folder), history)


CATALOG_CHANGE_EFFECTS_SQL = f"WITH h AS ({TOPIC_CATALOG_HISTORY_SQL})," + r"""
one AS (
  SELECT regexp_extract(path, '^servers\.[^.]*\.KafkaBrokerTopicMetrics\.(.+)\.MessagesInPerSec\.OneMinuteRate$', 1) AS topic,
         path, epoch - epoch % 60 AS slot, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM metric_samples
  WHERE regexp_full_match(path, 'servers\.[^.]*\.KafkaBrokerTopicMetrics\..+\.MessagesInPerSec\.OneMinuteRate')
  QUALIFY row_number() OVER (PARTITION BY path, slot ORDER BY received_at DESC,
                             value IS NULL OR isnan(value), value DESC) = 1),
s AS (SELECT topic, slot, sum(value) AS value FROM one GROUP BY ALL),
v AS (
  SELECT h.*, (SELECT avg(value) FROM s WHERE s.topic = h.topic AND slot * 1000000 >= epoch_us(valid_from)
               AND (valid_to IS NULL OR slot * 1000000 < epoch_us(valid_to))) AS rate
  FROM h)
SELECT b.topic_id, b.topic, b.valid_from AS changed_at, a.partitions AS partitions_before, b.partitions AS partitions_after,
       a.retention_ms AS retention_ms_before, b.retention_ms AS retention_ms_after, a.rate AS rate_before, b.rate AS rate_after,
       CASE WHEN a.rate <> 0 THEN b.rate / a.rate - 1 END AS change_ratio
FROM v a JOIN v b ON a.topic_id = b.topic_id AND a.valid_to = b.valid_from AND a.valid_from < b.valid_from
"""
