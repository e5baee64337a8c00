"""Roll-ups of merged topic rates: hourly and daily statistics, profiles, ranks.

"Merged slots" throughout: topic-metric paths of one measure and rate, the
latest delivery per ``(path, slot)`` (NaN as a gap), summed over hosts per
``(topic, slot)`` — null when no host has a value.  See
:func:`brokerstat.operators.samples.merged_slots`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerstat.functions.paths import node
from brokerstat.functions.timefmt import slot_of, utc_day
from brokerstat.operators.ranking import top_k_per_group, with_global_position
from brokerstat.operators.samples import (TOPIC_METRICS, clean_values, is_topic_metric,
                                          latest_per_slot, merged_slots, topic_slots)
from brokerstat.plans.ingestion import SPAN_START, ReportSpec, SPAN_END, records_from_samples
from brokerstat.session import work_dir
from brokerstat.sources.tables import samples as read_samples

MEASURES = ("MessagesInPerSec", "BytesInPerSec", "BytesOutPerSec")


def hourly_rollup(samples: DataFrame) -> DataFrame:
    slots = topic_slots(samples)
    return slots.groupBy("topic", slot_of("epoch", 3600).alias("hour_start")).agg(
        F.avg("value").alias("avg_rate"), F.min("value").alias("min_rate"),
        F.max("value").alias("max_rate"), F.count(F.lit(1)).cast("int").alias("n_slots"),
        F.count(F.when(F.col("value").isNull(), 1)).cast("int").alias("null_slots"))


def write_by_day(df: DataFrame, epoch_col: str, path: str, spread: str) -> DataFrame:
    """Write ``df`` partitioned by the UTC day of ``epoch_col``; return the table read back.

    A day is dealt over several tasks by a hash of the column ``spread``, a fourteenth of the
    shuffle partitions each; adaptive execution joins tasks that come out small.
    """
    buckets = -(-int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 14)
    (df.withColumn("day", utc_day(epoch_col))
     .repartition("day", F.pmod(F.xxhash64(spread), F.lit(buckets))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    return df.sparkSession.read.parquet(path).drop("day")


def hourly_topic_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_by_day(hourly_rollup(read_samples(spark, folder)), "hour_start",
                        work_dir(spark, "hourly_topic_rollup"), spread="topic")


def measure_slots(samples: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Merged one-minute-rate slots of all three measures: ``topic, measure, epoch, value``."""
    pattern = f"servers.*.{TOPIC_METRICS}.*.{{{','.join(MEASURES)}}}.OneMinuteRate"
    merged = merged_slots(samples, pattern, None, start, end)
    return merged.select(F.col("target").alias("topic"), node("series", 3).alias("measure"),
                         "epoch", "value")


def daily_rollup(samples: DataFrame) -> DataFrame:
    return measure_slots(samples).groupBy(
        "topic", "measure", slot_of("epoch", 86400).alias("day_start")).agg(
        F.avg("value").alias("avg_rate"), F.max("value").alias("max_rate"),
        F.count(F.lit(1)).cast("int").alias("n_slots"))


def daily_topic_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_rollup(read_samples(spark, folder))


def throughput_profile(samples: DataFrame) -> DataFrame:
    def mean_of(measure):
        return F.avg(F.when(F.col("measure") == measure, F.col("value")))

    prof = measure_slots(samples).groupBy("topic").agg(
        mean_of("MessagesInPerSec").alias("msg_rate"), mean_of("BytesInPerSec").alias("bytes_in_rate"),
        mean_of("BytesOutPerSec").alias("bytes_out_rate"))
    return prof.select("topic", "msg_rate", "bytes_in_rate", "bytes_out_rate",
                       F.try_divide("bytes_in_rate", F.nullif("msg_rate", F.lit(0.0))).alias("bytes_per_message"),
                       F.try_divide("bytes_out_rate", F.nullif("bytes_in_rate", F.lit(0.0))).alias("fanout"))


def topic_throughput_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return throughput_profile(read_samples(spark, folder))


def host_skew(samples: DataFrame) -> DataFrame:
    """Each topic's message-in total per broker, its share, and how many brokers carry it."""
    rows = clean_values(samples.filter(is_topic_metric() & F.col("path").endswith(
        ".MessagesInPerSec.OneMinuteRate"))).withColumn("topic", node("path", 3)) \
        .withColumn("host", node("path", 1))
    latest = latest_per_slot(rows, carry=("topic", "host"))
    per_host = latest.groupBy("topic", "host").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("host_total"))
    topic = Window.partitionBy("topic")
    topic_total = F.sum("host_total").over(topic)
    return per_host.select("topic", "host", "host_total",
                           F.when(topic_total != 0, F.col("host_total") / topic_total).alias("share"),
                           F.count(F.lit(1)).over(topic).cast("int").alias("n_hosts"))


def host_skew_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return host_skew(read_samples(spark, folder))


def broker_load(samples: DataFrame) -> DataFrame:
    """Per broker and hour: mean of its summed topic message-in rates vs its host-wide rate."""
    topic_path = is_topic_metric() & F.col("path").endswith(".MessagesInPerSec.OneMinuteRate")
    host_path = F.col("path").rlike(r"^servers\.[^.]*\.KafkaBrokerTopicMetrics\.MessagesInPerSec\.OneMinuteRate$")
    rows = clean_values(samples.filter(F.col("path").startswith("servers.") & (topic_path | host_path))) \
        .withColumn("host", node("path", 1)).withColumn("_is_topic", topic_path)
    latest = latest_per_slot(rows, carry=("host", "_is_topic"))
    per_slot = latest.groupBy("host", "epoch").agg(
        F.sum(F.when(F.col("_is_topic"), F.col("value"))).alias("topic_rate"),
        F.max(F.when(~F.col("_is_topic"), F.col("value"))).alias("host_rate"))
    return per_slot.groupBy("host", slot_of("epoch", 3600).alias("hour_start")).agg(
        F.avg("topic_rate").alias("avg_topic_rate"), F.avg("host_rate").alias("avg_host_rate"))


def broker_load_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return broker_load(read_samples(spark, folder))


def rank_history(samples: DataFrame) -> DataFrame:
    """Each topic's rank by daily total, and its change from the day before; equal totals share a rank.

    Topics are numbered over all days at once, so that no task ranks a whole day.  A rank is the
    distance from the day's first number to the first number with the same total.
    """
    daily = topic_slots(samples).groupBy("topic", slot_of("epoch", 86400).alias("day_start")) \
        .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("daily_total"))
    placed = with_global_position(daily, [F.col("day_start"), F.col("daily_total").desc()])
    totals = placed.groupBy("day_start", "daily_total").agg(F.min("position").alias("_place"))
    days = totals.groupBy("day_start").agg(F.min("_place").alias("_first"))
    ranks = totals.join(days, "day_start").withColumn("rank", (F.col("_place") - F.col("_first") + 1).cast("int"))
    ranked = placed.join(ranks, ["day_start", "daily_total"])
    prev_day = Window.partitionBy("topic").orderBy("day_start").rangeBetween(-86400, -86400)
    ranked = ranked.withColumn("prev_rank", F.max("rank").over(prev_day))
    return ranked.select("day_start", "topic", "daily_total", "rank", "prev_rank",
                         (F.col("prev_rank") - F.col("rank")).alias("rank_change"))


def topic_rank_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return rank_history(read_samples(spark, folder))


def growth_trend(daily: DataFrame) -> DataFrame:
    msgs = daily.filter(F.col("measure") == "MessagesInPerSec")
    prev_day = Window.partitionBy("topic").orderBy("day_start").rangeBetween(-86400, -86400)
    out = msgs.withColumn("prev_avg_rate", F.max("avg_rate").over(prev_day))
    ratio = F.when(F.col("prev_avg_rate") != 0, F.col("avg_rate") / F.col("prev_avg_rate") - 1)
    return out.select("topic", "day_start", "avg_rate", "prev_avg_rate", ratio.alias("change_ratio"))


def topic_growth_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return growth_trend(daily_rollup(read_samples(spark, folder)))


PERCENTILE_ACCURACY = 10000


def rate_percentiles(samples: DataFrame) -> DataFrame:
    vals = topic_slots(samples).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return vals.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "topic", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def topic_rate_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return rate_percentiles(read_samples(spark, folder))


def percentile_report(samples: DataFrame, regex: str, as_of: int, lookback: int, k: int = 20) -> DataFrame:
    """Top topics by approximate 95th-percentile merged rate, beside the exact total."""
    slots = topic_slots(samples, regex=regex, start=as_of - lookback, end=as_of) \
        .filter(F.col("value").isNotNull())
    per_topic = slots.groupBy("topic").agg(
        F.percentile_approx("value", 0.95, PERCENTILE_ACCURACY).alias("value"))
    total = slots.agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")).select(
        F.lit(0).alias("position"), F.lit(regex).alias("target"), "value")
    top = per_topic.orderBy(F.col("value").desc(), "topic").limit(k)
    top = top.select(F.row_number().over(Window.orderBy(F.col("value").desc(), "topic")).alias("position"),
                     F.col("topic").alias("target"), "value")
    return total.unionByName(top).select(F.col("position").cast("int"), "target", "value")


def ingestion_rate_percentile_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return percentile_report(read_samples(spark, folder), "app_in_.*", SPAN_END, 86400)


def distinct_series_per_day(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    topic = F.when(is_topic_metric(), node("path", 3))
    return samples.groupBy(slot_of("epoch", 86400).alias("day_start")).agg(
        F.approx_count_distinct("path", rsd).alias("n_paths"),
        F.approx_count_distinct(topic, rsd).alias("n_topics"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_distinct_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_series_per_day(read_samples(spark, folder))


def heavy_topics(samples: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Topics holding at least ``min_share`` of all sample rows.

    Counts are exact (a hash aggregate with map-side combining reads the feed
    once), which is within any approximate bound.
    """
    counts = samples.filter(is_topic_metric()).groupBy(node("path", 3).alias("topic")) \
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    # N counts every row; as a scalar subquery over the bare table it needs no
    # columns (Parquet answers from file footers) and no join.
    total_rows = samples.select(F.count(F.lit(1))).scalar()
    return counts.select("topic", "approx_rows", (F.col("approx_rows") / total_rows).alias("share")) \
        .filter(F.col("share") >= min_share)


def approx_heavy_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_topics(read_samples(spark, folder))


FAMILIES = ("old_app_in_", "app_in_", "app_out_", "svc_", "cdc_", "dlq_", "__")


def family_of(topic="target"):
    """The longest listed prefix the topic starts with, else ``other``."""
    expr = F.lit("other")
    for prefix in sorted(FAMILIES, key=len):
        expr = F.when(F.col(topic).startswith(prefix), F.lit(prefix)).otherwise(expr)
    return expr


def top_k_per_prefix(samples: DataFrame, as_of: int, lookback: int, k: int = 5) -> DataFrame:
    records = records_from_samples(samples, ReportSpec(regex=".*", as_of=as_of, lookback=lookback, k=k))
    records = records.withColumn("family", family_of("target"))
    totals = records.groupBy("family").agg(F.sum("value").alias("family_total"))
    top = top_k_per_group(records, ["family"], [F.col("value").desc(), F.col("target")], k)
    return top.join(totals, "family").select(
        "family", "position", "target", F.col("value").alias("message_count"), "family_total")


def top_k_per_prefix_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_k_per_prefix(read_samples(spark, folder), SPAN_END, 86400)


def report_backfill(samples: DataFrame, first: int, last: int, step: int, spec: ReportSpec,
                    topics: DataFrame | None = None) -> DataFrame:
    """The ingestion report at every ``as_of`` in ``first..last`` (every ``step`` s), in one pass.

    Each slot is tagged with the as-of times whose lookback covers it (at most
    ``lookback // step + 1`` of them), so the samples are read and de-duplicated
    once and every report is a group of the same aggregation.  ``topics``
    (``as_of, topic``) limits each report, total included, to the topics listed for it.
    """
    pattern, lb = spec.pattern, spec.lookback
    merged = merged_slots(samples, pattern, spec.regex, first - lb, last, spec.topic_node,
                          spec.merge_node, spec.name_node)
    first_as_of = F.greatest(F.lit(first), F.ceil((F.col("epoch") - F.lit(first)) / step) * step + first)
    span = F.sequence(first_as_of.cast("long"),
                      F.least(F.lit(last), F.col("epoch") + lb).cast("long"), F.lit(step).cast("long"))
    tagged = merged.filter(first_as_of <= F.least(F.lit(last), F.col("epoch") + lb)) \
        .withColumn("as_of", F.explode(span))
    value = F.coalesce(F.sum("value"), F.lit(0.0)) if spec.agg == "sum" else F.avg("value")
    records = tagged.groupBy("as_of", "series", "target").agg(
        F.max("epoch").cast("string").alias("at_timestamp"), value.alias("value")) \
        .filter(F.col("value").isNotNull())
    if topics is not None:
        listed = topics.select("as_of", F.col("topic").alias("target"))
        records = records.join(listed, ["as_of", "target"], "left_semi")
    spark = samples.sparkSession
    grid = spark.range(first, last + 1, step).select(F.col("id").alias("as_of"))
    totals = records.groupBy("as_of").agg(F.sum("value").alias("_t"))
    total_rows = grid.join(totals, "as_of", "left").select(
        "as_of", F.lit(0).cast("int").alias("position"), F.col("as_of").cast("string").alias("at_timestamp"),
        F.lit(spec.label).alias("target"), F.coalesce("_t", F.lit(0.0)).alias("message_count"))
    top = top_k_per_group(records, ["as_of"], [F.col("value").desc(), F.col("target")], spec.k) \
        .select("as_of", "position", "at_timestamp", "target", F.col("value").alias("message_count"))
    return total_rows.unionByName(top)


def report_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    spec = ReportSpec(regex="app_in_.*", lookback=300, agg="sum", k=20, as_of=SPAN_END)
    report = report_backfill(read_samples(spark, folder), SPAN_START + 3600, SPAN_END, 3600, spec)
    return write_by_day(report, "as_of", work_dir(spark, "report_backfill"), spread="as_of")


def merged_slots_sql(measures=("MessagesInPerSec",), regex: str | None = None,
                     start: int | None = None, end: int | None = None) -> str:
    """DuckDB CTEs ``picked, latest, merged(topic, measure, slot, value)`` for tests."""
    alts = "|".join(measures)
    where = [r"regexp_full_match(path, 'servers\.[^.]*\.KafkaBrokerTopicMetrics\.[^.]*\.(" + alts +
             r")\.OneMinuteRate')"]
    if start is not None:
        where.append(f"epoch - epoch % 60 BETWEEN {start} AND {end}")
    if regex is not None:
        where.append(f"regexp_matches(split_part(path, '.', 4), '^(?:{regex})')")
    return f"""
picked AS (
  SELECT path, epoch - epoch % 60 AS slot,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at
  FROM metric_samples WHERE {' AND '.join(where)}),
latest AS (
  SELECT path, slot, value FROM (
    SELECT *, row_number() OVER (PARTITION BY path, slot
                                 ORDER BY received_at DESC, value IS NULL, value DESC) AS rn
    FROM picked) WHERE rn = 1),
merged AS (
  SELECT split_part(path, '.', 4) AS topic, split_part(path, '.', 5) AS measure, slot,
         sum(value) AS value
  FROM latest GROUP BY ALL)"""


HOURLY_TOPIC_ROLLUP_SQL = "WITH" + merged_slots_sql() + """
SELECT topic, slot - slot % 3600 AS hour_start, avg(value) AS avg_rate, min(value) AS min_rate,
       max(value) AS max_rate, CAST(count(*) AS INTEGER) AS n_slots,
       CAST(count(*) - count(value) AS INTEGER) AS null_slots
FROM merged GROUP BY ALL
"""

DAILY_TOPIC_ROLLUP_SQL = "WITH" + merged_slots_sql(MEASURES) + """
SELECT topic, measure, slot - slot % 86400 AS day_start, avg(value) AS avg_rate,
       max(value) AS max_rate, CAST(count(*) AS INTEGER) AS n_slots
FROM merged GROUP BY ALL
"""

TOPIC_THROUGHPUT_PROFILE_SQL = "WITH" + merged_slots_sql(MEASURES) + """,
p AS (
  SELECT topic, avg(value) FILTER (WHERE measure = 'MessagesInPerSec') AS msg_rate,
         avg(value) FILTER (WHERE measure = 'BytesInPerSec') AS bytes_in_rate,
         avg(value) FILTER (WHERE measure = 'BytesOutPerSec') AS bytes_out_rate
  FROM merged GROUP BY topic)
SELECT topic, msg_rate, bytes_in_rate, bytes_out_rate,
       bytes_in_rate / nullif(msg_rate, 0) AS bytes_per_message,
       bytes_out_rate / nullif(bytes_in_rate, 0) AS fanout
FROM p
"""

HOST_SKEW_REPORT_SQL = "WITH" + merged_slots_sql() + """,
h AS (
  SELECT split_part(path, '.', 4) AS topic, split_part(path, '.', 2) AS host,
         coalesce(sum(value), 0) AS host_total
  FROM latest GROUP BY ALL)
SELECT topic, host, host_total,
       CASE WHEN sum(host_total) OVER (PARTITION BY topic) <> 0
            THEN host_total / sum(host_total) OVER (PARTITION BY topic) END AS share,
       CAST(count(*) OVER (PARTITION BY topic) AS INTEGER) AS n_hosts
FROM h
"""

BROKER_LOAD_REPORT_SQL = r"""
WITH picked AS (
  SELECT path, epoch - epoch % 60 AS slot,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at,
         len(string_split(path, '.')) = 6 AS is_topic
  FROM metric_samples
  WHERE regexp_full_match(path,
          'servers\.[^.]*\.KafkaBrokerTopicMetrics\.([^.]*\.)?MessagesInPerSec\.OneMinuteRate')),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path, slot
                                 ORDER BY received_at DESC, value IS NULL, value DESC) AS rn
    FROM picked) WHERE rn = 1),
s AS (
  SELECT split_part(path, '.', 2) AS host, slot,
         sum(value) FILTER (WHERE is_topic) AS topic_rate,
         max(value) FILTER (WHERE NOT is_topic) AS host_rate
  FROM latest GROUP BY ALL)
SELECT host, slot - slot % 3600 AS hour_start, avg(topic_rate) AS avg_topic_rate,
       avg(host_rate) AS avg_host_rate
FROM s GROUP BY ALL
"""

TOPIC_RANK_HISTORY_SQL = "WITH" + merged_slots_sql() + """,
d AS (SELECT topic, slot - slot % 86400 AS day_start, coalesce(sum(value), 0) AS daily_total
      FROM merged GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY day_start ORDER BY daily_total DESC) AS INTEGER)
                  AS rank FROM d)
SELECT a.day_start, a.topic, a.daily_total, a.rank, b.rank AS prev_rank, b.rank - a.rank AS rank_change
FROM r a LEFT JOIN r b ON a.topic = b.topic AND b.day_start = a.day_start - 86400
"""

TOPIC_GROWTH_TREND_SQL = "WITH" + merged_slots_sql() + """,
d AS (SELECT topic, slot - slot % 86400 AS day_start, avg(value) AS avg_rate
      FROM merged GROUP BY ALL)
SELECT a.topic, a.day_start, a.avg_rate, b.avg_rate AS prev_avg_rate,
       CASE WHEN b.avg_rate <> 0 THEN a.avg_rate / b.avg_rate - 1 END AS change_ratio
FROM d a LEFT JOIN d b ON a.topic = b.topic AND b.day_start = a.day_start - 86400
"""

APPROX_HEAVY_TOPICS_SQL = """
WITH c AS (
  SELECT CASE WHEN len(string_split(path, '.')) = 6 AND starts_with(path, 'servers.')
                   AND split_part(path, '.', 3) = 'KafkaBrokerTopicMetrics'
              THEN split_part(path, '.', 4) END AS topic, count(*) AS n
  FROM metric_samples GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT topic, n AS approx_rows, n / total AS share FROM c, t
WHERE topic IS NOT NULL AND n / total >= 0.01
"""

_FAMILY = ("CASE WHEN starts_with(topic, 'old_app_in_') THEN 'old_app_in_' "
           "WHEN starts_with(topic, 'app_out_') THEN 'app_out_' "
           "WHEN starts_with(topic, 'app_in_') THEN 'app_in_' "
           "WHEN starts_with(topic, 'svc_') THEN 'svc_' WHEN starts_with(topic, 'cdc_') THEN 'cdc_' "
           "WHEN starts_with(topic, 'dlq_') THEN 'dlq_' WHEN starts_with(topic, '__') THEN '__' "
           "ELSE 'other' END")

TOP_K_PER_PREFIX_SQL = "WITH" + merged_slots_sql(("MessagesInPerSec",), ".*", SPAN_END - 86400, SPAN_END) + f""",
rec AS (SELECT topic, coalesce(sum(value), 0) AS v, {_FAMILY} AS family FROM merged GROUP BY topic),
ranked AS (SELECT *, row_number() OVER (PARTITION BY family ORDER BY v DESC, topic) AS pos,
                  sum(v) OVER (PARTITION BY family) AS family_total FROM rec)
SELECT family, CAST(pos AS INTEGER) AS position, topic AS target, v AS message_count, family_total
FROM ranked WHERE pos <= 5
"""

REPORT_BACKFILL_SQL = "WITH" + merged_slots_sql(("MessagesInPerSec",), "app_in_.*",
                                               SPAN_START + 3600 - 300, SPAN_END) + f""",
grid AS (SELECT range AS as_of FROM range({SPAN_START + 3600}, {SPAN_END + 1}, 3600)),
rec AS (
  SELECT g.as_of, m.topic, CAST(max(m.slot) AS VARCHAR) AS ts, coalesce(sum(m.value), 0) AS v
  FROM grid g JOIN merged m ON m.slot BETWEEN g.as_of - 300 AND g.as_of GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY v DESC, topic) AS pos FROM rec)
SELECT g.as_of, 0 AS position, CAST(g.as_of AS VARCHAR) AS at_timestamp, 'app_in_.*' AS target,
       coalesce((SELECT sum(v) FROM rec WHERE rec.as_of = g.as_of), 0) AS message_count
FROM grid g
UNION ALL
SELECT as_of, CAST(pos AS INTEGER), ts, topic, v FROM ranked WHERE pos <= 20
"""
