"""Feed and traffic health: gaps, staleness, spans, lateness, anomalies and trends.

Every per-series computation here works on one row per minute slot at most, so
a window partitioned by series is bounded by the length of the time span, not
by how many raw rows a hot topic sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerstat.functions.paths import node, path_matches_glob
from brokerstat.operators.samples import clean_values, latest_per_slot, topic_measure_pattern, topic_slots
from brokerstat.plans.ingestion import SPAN_END, SPAN_START
from brokerstat.plans.rollup_jobs import hourly_rollup, merged_slots_sql
from brokerstat.sources.tables import samples as read_samples

SLOT = 60


def gap_report(samples: DataFrame) -> DataFrame:
    """Per path: slot range, expected slots, values present, gaps and the longest gap."""
    real_epoch = F.when(F.col("value").isNotNull(), F.col("epoch"))
    before = Window.partitionBy("path").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    latest = latest_per_slot(clean_values(samples)).withColumn(
        "_gap", (real_epoch - F.last(real_epoch, ignorenulls=True).over(before)) / SLOT - 1)
    out = latest.groupBy("path").agg(
        F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"),
        F.count("value").alias("n_values"),
        F.min(real_epoch).alias("_first_value"), F.max(real_epoch).alias("_last_value"),
        F.max("_gap").alias("_interior"))
    expected = ((F.col("last_epoch") - F.col("first_epoch")) / SLOT + 1).cast("long")
    longest = F.when(F.col("n_values") == 0, expected).otherwise(F.greatest(
        F.coalesce(F.col("_interior"), F.lit(0)),
        (F.col("_first_value") - F.col("first_epoch")) / SLOT,
        (F.col("last_epoch") - F.col("_last_value")) / SLOT))
    return out.select("path", "first_epoch", "last_epoch", expected.alias("expected"),
                      "n_values", (expected - F.col("n_values")).alias("n_gaps"),
                      longest.cast("long").alias("longest_gap"))


def series_gap_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return gap_report(read_samples(spark, folder))


def stale_series(samples: DataFrame, as_of: int, max_age: int = 3600) -> DataFrame:
    """Paths whose last real value (non-null, non-NaN, at or before ``as_of``) is too old."""
    real = F.col("value").isNotNull() & ~F.isnan("value") & (F.col("epoch") <= as_of)
    last = samples.groupBy("path").agg(F.max(F.when(real, F.col("epoch"))).alias("last_value_epoch"))
    return last.filter(F.col("last_value_epoch").isNull() | (F.col("last_value_epoch") < as_of - max_age)) \
        .select("path", "last_value_epoch", (F.lit(as_of) - F.col("last_value_epoch")).alias("age_s"))


def stale_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return stale_series(read_samples(spark, folder), SPAN_END, 3600)


def fill_forward(slots: DataFrame, max_points: int = 5) -> DataFrame:
    """Each topic on a regular minute grid from its first to last slot.

    Missing grid points are generated from the distance to the next slot (no
    join); a null point takes the last non-null value of the previous
    ``max_points`` points and is marked ``filled``.
    """
    by_topic = Window.partitionBy("topic").orderBy("epoch")
    until = F.coalesce(F.lead("epoch").over(by_topic) - SLOT, F.col("epoch"))
    grid = slots.withColumn("_until", until).select(
        "topic", F.posexplode(F.sequence("epoch", "_until", F.lit(SLOT).cast("long"))).alias("_n", "epoch"),
        "value").withColumn("value", F.when(F.col("_n") == 0, F.col("value")))
    back = by_topic.rowsBetween(-max_points, -1)
    carried = F.last("value", ignorenulls=True).over(back)
    filled = grid.withColumn("_carried", carried)
    return filled.select(
        "topic", "epoch", F.coalesce("value", "_carried").alias("value"),
        (F.col("value").isNull() & F.col("_carried").isNotNull()).alias("filled"))


def series_fill_forward_job(spark: SparkSession, folder: str) -> DataFrame:
    slots = topic_slots(read_samples(spark, folder), start=SPAN_END - 86400, end=SPAN_END)
    return fill_forward(slots)


def active_spans(slots: DataFrame, max_silence: int = 600) -> DataFrame:
    """Runs of non-null slots of a topic separated by silences longer than ``max_silence``."""
    active = slots.filter(F.col("value").isNotNull())
    by_topic = Window.partitionBy("topic").orderBy("epoch")
    starts = F.coalesce((F.col("epoch") - F.lag("epoch").over(by_topic)) > max_silence, F.lit(True))
    spans = active.withColumn("_span", F.sum(starts.cast("int")).over(
        by_topic.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return spans.groupBy("topic", "_span").agg(
        F.min("epoch").alias("span_start"), F.max("epoch").alias("span_end"),
        F.count(F.lit(1)).cast("int").alias("n_slots"), F.avg("value").alias("avg_rate")) \
        .drop("_span")


def topic_active_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_spans(topic_slots(read_samples(spark, folder)))


UNDER_REPLICATED = "servers.*.ReplicaManager.UnderReplicatedPartitions.Value"


def under_replicated_spans(samples: DataFrame) -> DataFrame:
    """Per broker, maximal runs of consecutive slots reporting under-replicated partitions."""
    rows = clean_values(samples.filter(path_matches_glob(UNDER_REPLICATED))) \
        .withColumn("host", node("path", 1))
    latest = latest_per_slot(rows, carry=("host",))
    bad = latest.filter(F.col("value") > 0)
    by_host = Window.partitionBy("host").orderBy("epoch")
    island = (F.col("epoch") / SLOT).cast("long") - F.row_number().over(by_host)
    return bad.withColumn("_island", island).groupBy("host", "_island").agg(
        F.min("epoch").alias("start_epoch"), F.max("epoch").alias("end_epoch"),
        F.count(F.lit(1)).cast("int").alias("n_slots"), F.max("value").alias("max_value")) \
        .drop("_island")


def under_replicated_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    return under_replicated_spans(read_samples(spark, folder))


MESSAGES_IN = topic_measure_pattern("MessagesInPerSec", "OneMinuteRate")


def broker_outages(samples: DataFrame, as_of: int, min_slots: int = 5, before: int = 60) -> DataFrame:
    """Runs of at least ``min_slots`` minutes without any value from a broker, and the rate missed.

    ``lost_rate`` sums, over the topics the broker reported in the ``before`` slots ahead of the run,
    their mean message-in rate there.  ``ongoing`` runs last until ``as_of``.
    """
    end = as_of - as_of % SLOT
    rows = clean_values(samples.filter(F.col("path").startswith("servers.") & (F.col("epoch") < end + SLOT))) \
        .withColumn("host", node("path", 1))
    reported = latest_per_slot(rows, carry=("host",)).filter(F.col("value").isNotNull()) \
        .select("host", "epoch").distinct()
    following = F.lead("epoch").over(Window.partitionBy("host").orderBy("epoch"))
    outages = reported.withColumn("_next", following).select(
        "host", (F.col("epoch") + SLOT).alias("start_epoch"),
        (F.coalesce("_next", F.lit(end + SLOT)) - SLOT).alias("end_epoch"), F.col("_next").isNull().alias("ongoing")) \
        .withColumn("n_slots", ((F.col("end_epoch") - F.col("start_epoch")) / SLOT + 1).cast("long")) \
        .filter(F.col("n_slots") >= min_slots)
    rates = latest_per_slot(rows.filter(path_matches_glob(MESSAGES_IN)), carry=("host",)) \
        .filter(F.col("value").isNotNull())
    # One row per outage and slot ahead of it, so that rates join by host and slot, not by host alone.
    ahead = outages.select("host", "start_epoch", F.explode(F.sequence(
        F.col("start_epoch") - before * SLOT, F.col("start_epoch") - SLOT, F.lit(SLOT).cast("long"))).alias("epoch"))
    lost = ahead.join(rates, ["host", "epoch"]).groupBy("host", "start_epoch", "path").agg(F.avg("value").alias("_rate")) \
        .groupBy("host", "start_epoch").agg(F.count(F.lit(1)).cast("int").alias("n_topics"), F.sum("_rate").alias("lost_rate"))
    return outages.join(lost, ["host", "start_epoch"], "left").select(
        "host", "start_epoch", "end_epoch", "n_slots", "ongoing", F.coalesce("n_topics", F.lit(0)).alias("n_topics"),
        F.coalesce("lost_rate", F.lit(0.0)).alias("lost_rate"))


def broker_outages_job(spark: SparkSession, folder: str) -> DataFrame:
    return broker_outages(read_samples(spark, folder), SPAN_END)


def late_samples(samples: DataFrame, late_after: int = 300) -> DataFrame:
    """How late raw rows arrive per broker and day (every row counts)."""
    delay = (F.unix_micros("received_at") - F.col("epoch") * F.lit(1000000)) / F.lit(1e6)
    rows = samples.select(node("path", 1).alias("host"),
                          (F.col("epoch") - F.pmod("epoch", F.lit(86400))).alias("day_start"),
                          delay.alias("delay_s"))
    out = rows.groupBy("host", "day_start").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("delay_s") > late_after, 1)).alias("n_late"),
        F.max("delay_s").alias("max_delay_s"),
        F.count(F.when(F.col("delay_s") > 86400, 1)).alias("p_over_day"))
    return out.select("host", "day_start", "n_rows", "n_late",
                      (F.col("n_late") / F.col("n_rows")).alias("late_share"), "max_delay_s", "p_over_day")


def late_sample_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_samples(read_samples(spark, folder))


def rate_anomalies(hourly: DataFrame, min_hours: int = 12, threshold: float = 3.0) -> DataFrame:
    """Topic hours more than ``threshold`` standard deviations from the previous day's hours."""
    rated = hourly.filter(F.col("avg_rate").isNotNull())
    base = Window.partitionBy("topic").orderBy("hour_start").rangeBetween(-86400, -3600)
    scored = rated.select("topic", "hour_start", "avg_rate",
                          F.count("avg_rate").over(base).alias("_n"),
                          F.avg("avg_rate").over(base).alias("baseline_mean"),
                          F.stddev_samp("avg_rate").over(base).alias("baseline_std"))
    z = (F.col("avg_rate") - F.col("baseline_mean")) / F.col("baseline_std")
    return scored.filter((F.col("_n") >= min_hours) & (F.col("baseline_std") > 0)) \
        .withColumn("z", z).filter(F.abs("z") > threshold).drop("_n")


def rate_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return rate_anomalies(hourly_rollup(read_samples(spark, folder)))


def rate_trend(hourly: DataFrame, origin: int = SPAN_START) -> DataFrame:
    """Least-squares line through each topic's hourly average rate, with r squared."""
    pts = hourly.filter(F.col("avg_rate").isNotNull()).select(
        "topic", ((F.col("hour_start") - origin) / 3600).alias("x"), F.col("avg_rate").alias("y"))
    fit = pts.groupBy("topic").agg(
        F.count(F.lit(1)).cast("int").alias("n_hours"), F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"), F.corr("x", "y").alias("_r"))
    return fit.filter((F.col("n_hours") >= 3) & (F.col("_vx") > 0)).select(
        "topic", "n_hours", "slope", "intercept",
        F.when(F.col("_vy") > 0, F.col("_r") * F.col("_r")).alias("r2"))


def topic_rate_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return rate_trend(hourly_rollup(read_samples(spark, folder)))


_LATEST_ALL = """
WITH picked AS (
  SELECT path, epoch - epoch % 60 AS slot,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at
  FROM metric_samples),
latest AS (
  SELECT path, slot, value FROM (
    SELECT *, row_number() OVER (PARTITION BY path, slot
                                 ORDER BY received_at DESC, value IS NULL, value DESC) AS rn
    FROM picked) WHERE rn = 1)"""

SERIES_GAP_REPORT_SQL = _LATEST_ALL + """,
b AS (
  SELECT path, min(slot) AS first_epoch, max(slot) AS last_epoch, count(value) AS n_values,
         min(slot) FILTER (WHERE value IS NOT NULL) AS fv, max(slot) FILTER (WHERE value IS NOT NULL) AS lv
  FROM latest GROUP BY path),
g AS (
  SELECT path, max((slot - prev) // 60 - 1) AS interior FROM (
    SELECT path, slot, lag(slot) OVER (PARTITION BY path ORDER BY slot) AS prev
    FROM latest WHERE value IS NOT NULL) GROUP BY path)
SELECT b.path, first_epoch, last_epoch, (last_epoch - first_epoch) // 60 + 1 AS expected, n_values,
       (last_epoch - first_epoch) // 60 + 1 - n_values AS n_gaps,
       CASE WHEN n_values = 0 THEN (last_epoch - first_epoch) // 60 + 1
            ELSE greatest(coalesce(interior, 0), (fv - first_epoch) // 60, (last_epoch - lv) // 60)
       END AS longest_gap
FROM b LEFT JOIN g ON b.path = g.path
"""

BROKER_OUTAGES_SQL = _LATEST_ALL + r""",
l AS (SELECT *, split_part(path, '.', 2) AS host FROM latest
      WHERE starts_with(path, 'servers.') AND slot <= 1779062400 AND value IS NOT NULL),
n AS (SELECT host, slot, lead(slot) OVER (PARTITION BY host ORDER BY slot) AS nxt
      FROM (SELECT DISTINCT host, slot FROM l)),
o AS (SELECT host, slot + 60 AS s, coalesce(nxt - 60, 1779062400) AS e, nxt IS NULL AS ongoing FROM n
      WHERE (coalesce(nxt - 60, 1779062400) - slot) // 60 >= 5),
t AS (SELECT o.host, o.s, l.path, avg(l.value) AS rate FROM o JOIN l ON l.host = o.host
        AND l.slot BETWEEN o.s - 3600 AND o.s - 60
      WHERE regexp_full_match(l.path, 'servers\.[^.]*\.KafkaBrokerTopicMetrics\.[^.]*\.MessagesInPerSec\.OneMinuteRate')
      GROUP BY ALL),
i AS (SELECT host, s, count(*) AS n, sum(rate) AS rate FROM t GROUP BY ALL)
SELECT o.host, o.s AS start_epoch, o.e AS end_epoch, (o.e - o.s) // 60 + 1 AS n_slots, ongoing,
       coalesce(i.n, 0) AS n_topics, coalesce(i.rate, 0) AS lost_rate
FROM o LEFT JOIN i ON i.host = o.host AND i.s = o.s
"""

STALE_SERIES_SQL = """
WITH l AS (
  SELECT path, max(epoch) FILTER (WHERE value IS NOT NULL AND NOT isnan(value) AND epoch <= 1779062400)
           AS last_value_epoch
  FROM metric_samples GROUP BY path)
SELECT path, last_value_epoch, 1779062400 - last_value_epoch AS age_s FROM l
WHERE last_value_epoch IS NULL OR last_value_epoch < 1779062400 - 3600
"""

UNDER_REPLICATED_SPANS_SQL = _LATEST_ALL.replace(
    "FROM metric_samples)",
    r"FROM metric_samples WHERE regexp_full_match(path, "
    r"'servers\.[^.]*\.ReplicaManager\.UnderReplicatedPartitions\.Value'))") + """,
bad AS (
  SELECT split_part(path, '.', 2) AS host, slot, value,
         slot // 60 - row_number() OVER (PARTITION BY split_part(path, '.', 2) ORDER BY slot) AS isl
  FROM latest WHERE value > 0)
SELECT host, min(slot) AS start_epoch, max(slot) AS end_epoch, CAST(count(*) AS INTEGER) AS n_slots,
       max(value) AS max_value
FROM bad GROUP BY host, isl
"""

LATE_SAMPLE_REPORT_SQL = """
WITH r AS (
  SELECT split_part(path, '.', 2) AS host, epoch - epoch % 86400 AS day_start,
         (epoch_us(received_at) - epoch * 1000000) / 1e6 AS delay_s
  FROM metric_samples)
SELECT host, day_start, count(*) AS n_rows, count(*) FILTER (WHERE delay_s > 300) AS n_late,
       count(*) FILTER (WHERE delay_s > 300) / count(*) AS late_share, max(delay_s) AS max_delay_s,
       count(*) FILTER (WHERE delay_s > 86400) AS p_over_day
FROM r GROUP BY ALL
"""


def _merged_sql(start=None, end=None):
    return merged_slots_sql(("MessagesInPerSec",), None, start, end)


TOPIC_ACTIVE_SPANS_SQL = "WITH" + _merged_sql() + """,
a AS (
  SELECT topic, slot, value,
         CASE WHEN slot - lag(slot) OVER (PARTITION BY topic ORDER BY slot) <= 600 THEN 0 ELSE 1 END AS s
  FROM merged WHERE value IS NOT NULL),
n AS (SELECT *, sum(s) OVER (PARTITION BY topic ORDER BY slot ROWS UNBOUNDED PRECEDING) AS span FROM a)
SELECT topic, min(slot) AS span_start, max(slot) AS span_end, CAST(count(*) AS INTEGER) AS n_slots,
       avg(value) AS avg_rate
FROM n GROUP BY topic, span
"""

SERIES_FILL_FORWARD_SQL = "WITH" + _merged_sql(SPAN_END - 86400, SPAN_END) + """,
bounds AS (SELECT topic, min(slot) AS lo, max(slot) AS hi FROM merged GROUP BY topic),
grid AS (SELECT topic, unnest(range(lo, hi + 60, 60)) AS slot FROM bounds),
g AS (
  SELECT grid.topic, grid.slot, m.value FROM grid
  LEFT JOIN merged m ON m.topic = grid.topic AND m.slot = grid.slot),
f AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (
              PARTITION BY topic ORDER BY slot ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS carried
  FROM g)
SELECT topic, slot AS epoch, coalesce(value, carried) AS value,
       value IS NULL AND carried IS NOT NULL AS filled
FROM f
"""

_HOURLY = "WITH" + _merged_sql() + """,
h AS (SELECT topic, slot - slot % 3600 AS hour_start, avg(value) AS avg_rate
      FROM merged GROUP BY ALL HAVING count(value) > 0)"""

RATE_ANOMALIES_SQL = _HOURLY + """,
s AS (
  SELECT a.topic, a.hour_start, a.avg_rate, count(b.avg_rate) AS n, avg(b.avg_rate) AS baseline_mean,
         stddev_samp(b.avg_rate) AS baseline_std
  FROM h a JOIN h b ON a.topic = b.topic
   AND b.hour_start BETWEEN a.hour_start - 86400 AND a.hour_start - 3600
  GROUP BY a.topic, a.hour_start, a.avg_rate)
SELECT topic, hour_start, avg_rate, baseline_mean, baseline_std,
       (avg_rate - baseline_mean) / baseline_std AS z
FROM s WHERE n >= 12 AND baseline_std > 0 AND abs((avg_rate - baseline_mean) / baseline_std) > 3
"""

TOPIC_RATE_TREND_SQL = _HOURLY + f""",
p AS (SELECT topic, (hour_start - {SPAN_START}) / 3600 AS x, avg_rate AS y FROM h)
SELECT topic, CAST(count(*) AS INTEGER) AS n_hours, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN corr(x, y) * corr(x, y) END AS r2
FROM p GROUP BY topic HAVING count(*) >= 3 AND var_pop(x) > 0
"""
