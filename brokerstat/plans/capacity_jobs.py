"""Capacity of the estate: traffic volumes, disk held by topics, and the size of the sample store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.functions.timefmt import slot_of, utc_day
from brokerstat.operators.catalog import live_catalog
from brokerstat.operators.samples import clean_values, latest_per_slot
from brokerstat.plans.catalog_jobs import _LIVE_CATALOG_CTE
from brokerstat.plans.ingestion import SPAN_END
from brokerstat.plans.rollup_jobs import (FAMILIES, MEASURES, family_of, measure_slots,
                                          merged_slots_sql, write_by_day)
from brokerstat.plans.store import SAMPLES_INGEST_SQL, quarantine_reason
from brokerstat.session import work_dir
from brokerstat.sources.tables import read_table
from brokerstat.sources.tables import samples as read_samples

SLOT = 60
DEFAULT_RETENTION_MS = 604_800_000  # a week, the cluster default
BYTES_IN_PATH = r"^servers\.[^.]*\.KafkaBrokerTopicMetrics\.(.+)\.BytesInPerSec\.OneMinuteRate$"


def traffic_usage(samples: DataFrame) -> DataFrame:
    """Messages and bytes moved per topic family and day, with subtotals.

    Rates are per second, so each merged slot adds its value times 60.  A null ``family`` or
    ``day_start`` marks a subtotal over all of them.  Topics are counted once per row's scope.
    """
    def volume(measure: str):
        return F.coalesce(F.sum(F.when(F.col("measure") == measure, F.col("value") * SLOT)), F.lit(0.0))

    names = dict(zip(("messages", "bytes_in", "bytes_out"), MEASURES))
    daily = measure_slots(samples).groupBy("topic", slot_of("epoch", 86400).alias("day_start")).agg(
        *[volume(measure).alias(name) for name, measure in names.items()])
    return daily.withColumn("family", family_of("topic")).cube("family", "day_start").agg(
        *[F.sum(name).alias(name) for name in names], F.count_distinct("topic").alias("n_topics"))


def traffic_usage_statement_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_usage(read_samples(spark, folder))


def retention_footprint(samples: DataFrame, live: DataFrame, as_of: int) -> DataFrame:
    """The disk each live topic holds: its mean byte-in rate over its retention, times the retention.

    Unlimited retention and compacted topics have no estimate, as age deletes nothing there.
    """
    rows = samples.filter(F.col("path").rlike(BYTES_IN_PATH) & F.col("path").startswith("servers.")
                          & F.col("path").endswith(".BytesInPerSec.OneMinuteRate"))
    latest = latest_per_slot(clean_values(rows).withColumn("topic", F.regexp_extract("path", BYTES_IN_PATH, 1)),
                             carry=("topic",))
    slots = latest.filter(F.col("epoch") <= as_of).groupBy("topic", "epoch").agg(F.sum("value").alias("rate"))
    topics = live.withColumn("retention_ms", F.coalesce("retention_ms", F.lit(DEFAULT_RETENTION_MS)))
    unlimited = F.col("retention_ms") < 0
    held = unlimited | (F.col("epoch") * 1000 > F.lit(as_of * 1000) - F.col("retention_ms"))
    rates = slots.join(topics.select("topic_id", "topic", "retention_ms"), "topic").filter(held) \
        .groupBy("topic_id").agg(F.avg("rate").alias("bytes_in_rate"))
    ages = ~unlimited & ~F.col("cleanup_policy").eqNullSafe("compact")
    size = F.when(ages, F.col("bytes_in_rate") * F.col("retention_ms") / 1000)
    return topics.join(rates, "topic_id", "left").select(
        "topic_id", "topic", "retention_ms", "bytes_in_rate", size.alias("est_bytes"),
        (size * F.col("replication_factor")).alias("est_bytes_replicated"))


def retention_footprint_job(spark: SparkSession, folder: str) -> DataFrame:
    live = live_catalog(read_table(spark, folder, "broker_topics"), read_table(spark, folder, "topic_changes"))
    return retention_footprint(read_samples(spark, folder), live, SPAN_END)


def aged_samples(store: DataFrame, as_of: int) -> DataFrame:
    """Store rows thinned by age: minutes for two days, five-minute means for a week, then hourly means.

    ``value`` is the mean of a window's ``n_values`` real values (null if none) and ``n_slots`` counts
    its store rows, gaps included.  ``as_of`` must be a full hour, so that no window has two steps.
    Aged rows can be aged again later: they count with their numbers of values and slots.
    """
    if as_of % 3600:
        raise ValueError("as_of must be a full hour")
    step = F.when(F.col("epoch") >= as_of - 2 * 86400, 60).when(F.col("epoch") >= as_of - 7 * 86400, 300) \
        .otherwise(3600)
    if "n_slots" not in store.columns:
        store = store.withColumns({"n_values": F.col("value").isNotNull().cast("int"), "n_slots": F.lit(1)})
    windows = store.withColumn("step", step).withColumn("epoch", F.col("epoch") - F.pmod("epoch", "step"))
    return windows.groupBy("path", "epoch", "step").agg(
        F.try_divide(F.sum(F.col("value") * F.col("n_values")), F.sum("n_values")).alias("value"),
        F.sum("n_values").cast("int").alias("n_values"), F.sum("n_slots").cast("int").alias("n_slots")).withColumn("day", utc_day("epoch"))


def samples_age_out_job(spark: SparkSession, folder: str) -> DataFrame:
    """The clean samples, aged and written by day."""
    good = read_samples(spark, folder).filter(quarantine_reason().isNull()).withColumn("epoch", slot_of("epoch"))
    aged = aged_samples(latest_per_slot(good), SPAN_END)
    written = write_by_day(aged, "epoch", work_dir(spark, "samples_age_out"), spread="path")
    return written.withColumn("day", utc_day("epoch"))


_FAMILY = "CASE " + " ".join(f"WHEN starts_with(topic, '{p}') THEN '{p}'" for p in FAMILIES) + " ELSE 'other' END"

TRAFFIC_USAGE_STATEMENT_SQL = "WITH" + merged_slots_sql(MEASURES) + f"""
SELECT {_FAMILY} AS family, slot - slot % 86400 AS day_start,
       coalesce(sum(value * 60) FILTER (WHERE measure = 'MessagesInPerSec'), 0) AS messages,
       coalesce(sum(value * 60) FILTER (WHERE measure = 'BytesInPerSec'), 0) AS bytes_in,
       coalesce(sum(value * 60) FILTER (WHERE measure = 'BytesOutPerSec'), 0) AS bytes_out,
       count(DISTINCT topic) AS n_topics
FROM merged GROUP BY CUBE (1, 2)
"""

RETENTION_FOOTPRINT_SQL = "WITH" + _LIVE_CATALOG_CTE + r""",
b AS (
  SELECT regexp_extract(path,
           '^servers\.[^.]*\.KafkaBrokerTopicMetrics\.(.+)\.BytesInPerSec\.OneMinuteRate$', 1) AS topic,
         path, epoch - epoch % 60 AS slot, CASE WHEN NOT isnan(value) THEN value END AS value, received_at
  FROM metric_samples
  WHERE regexp_full_match(path, 'servers\.[^.]*\.KafkaBrokerTopicMetrics\..+\.BytesInPerSec\.OneMinuteRate')),
one AS (
  SELECT topic, slot, value FROM b
  QUALIFY row_number() OVER (PARTITION BY path, slot ORDER BY received_at DESC, value IS NULL, value DESC) = 1),
s AS (SELECT topic, slot, sum(value) AS rate FROM one WHERE slot <= 1779062400 GROUP BY ALL),
t AS (SELECT * REPLACE (coalesce(retention_ms, 604800000) AS retention_ms) FROM live),
r AS (
  SELECT topic_id, avg(rate) AS rate FROM t JOIN s ON s.topic = t.topic
  WHERE retention_ms < 0 OR slot > 1779062400 - retention_ms / 1000 GROUP BY topic_id),
e AS (
  SELECT t.*, r.rate, CASE WHEN retention_ms >= 0 AND cleanup_policy IS DISTINCT FROM 'compact'
                           THEN r.rate * retention_ms / 1000 END AS est
  FROM t LEFT JOIN r ON r.topic_id = t.topic_id)
SELECT topic_id, topic, retention_ms, rate AS bytes_in_rate, est AS est_bytes,
       est * replication_factor AS est_bytes_replicated
FROM e
"""

SAMPLES_AGE_OUT_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN epoch >= 1779062400 - 172800 THEN 60
                 WHEN epoch >= 1779062400 - 604800 THEN 300 ELSE 3600 END AS step
  FROM ({SAMPLES_INGEST_SQL}))
SELECT path, epoch - epoch % step AS w, step, avg(value) AS value, count(value) AS n_values,
       count(*) AS n_slots, CAST(make_timestamp(w * 1000000) AS DATE) AS day
FROM s GROUP BY ALL
"""
