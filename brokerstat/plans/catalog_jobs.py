"""Catalog jobs: the live catalog, its history, and how it compares with the samples."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.functions.paths import node
from brokerstat.operators import catalog as cat
from brokerstat.operators.samples import is_topic_metric, topic_slots
from brokerstat.plans.ingestion import SPAN_END, SPAN_START, ReportSpec
from brokerstat.plans.rollup_jobs import REPORT_BACKFILL_SQL, merged_slots_sql, report_backfill
from brokerstat.plans.store import complete_folders
from brokerstat.session import work_dir
from brokerstat.sources.tables import read_table
from brokerstat.sources.tables import samples as read_samples


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "broker_topics"), read_table(spark, folder, "topic_changes")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The live topics of the catalog table at ``path``."""
    return spark.read.parquet(f"{path}/live/{complete_folders(spark, f'{path}/live')[-1]}")


def merge_catalog(spark: SparkSession, listing: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Merge changes that the catalog table at ``path`` doesn't know yet, and return its live topics.

    The table keeps the changes it has applied, so late ones take their place in ``changed_at``
    order.  Only topics with new changes are worked out again; the others are carried over.  Each merge
    writes a version, which counts once it is complete: a stopped merge changes nothing.  Without new
    changes the table stays as it is.  ``listing`` is the same at every call.
    """
    versions = complete_folders(spark, f"{path}/live")
    fresh = cat.clean_changes(changes)
    if versions:
        known = spark.read.schema(changes.schema).parquet(*[f"{path}/log/{v}" for v in versions])
        fresh = fresh.join(known.select("change_id"), "change_id", "left_anti").select(changes.columns)
    version = f"{len(versions):08d}-{uuid.uuid4().hex}"
    fresh.write.parquet(f"{path}/log/{version}")
    fresh = spark.read.schema(changes.schema).parquet(f"{path}/log/{version}")
    if not versions:
        live = cat.live_catalog(listing, fresh)
    elif fresh.isEmpty():
        return read_catalog(spark, path)
    else:
        touched = fresh.select("topic_id").distinct()
        again = cat.live_catalog(listing.join(touched, "topic_id", "left_semi"),
                                 known.unionByName(fresh).join(touched, "topic_id", "left_semi"))
        live = read_catalog(spark, path).join(touched, "topic_id", "left_anti").unionByName(again)
    live.write.parquet(f"{path}/live/{version}")
    return read_catalog(spark, path)


def topic_catalog_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_catalog(spark, *_inputs(spark, folder), work_dir(spark, "topic_catalog"))


def topic_catalog_history_job(spark: SparkSession, folder: str) -> DataFrame:
    listing, changes = _inputs(spark, folder)
    path = work_dir(spark, "topic_catalog_history")
    cat.catalog_history(listing, changes).write.parquet(path)
    return spark.read.parquet(path)


def catalog_drift(samples: DataFrame, live: DataFrame) -> DataFrame:
    """Topic names known to only one of the samples and the live (non-internal) catalog."""
    seen = samples.filter(is_topic_metric()).groupBy(node("path", 3).alias("topic")) \
        .agg(F.max("epoch").alias("last_epoch")).withColumn("_s", F.lit(True))
    listed = live.filter(~F.col("is_internal")).select("topic").distinct() \
        .withColumn("_c", F.lit(True))
    both = seen.join(listed, "topic", "full_outer")
    in_s = F.coalesce("_s", F.lit(False))
    in_c = F.coalesce("_c", F.lit(False))
    return both.filter(in_s != in_c).select(
        "topic", in_s.alias("in_samples"), in_c.alias("in_catalog"),
        F.when(in_s, F.col("last_epoch")).alias("last_epoch"))


def catalog_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    listing, changes = _inputs(spark, folder)
    return catalog_drift(read_samples(spark, folder), cat.live_catalog(listing, changes))


# The topic is everything between the host and the last two nodes, dots included.
TOPIC_PATH = r"^servers\.[^.]*\.KafkaBrokerTopicMetrics\.(.+)\.[^.]*\.[^.]*$"
MESSAGES_IN_PATH = r"^servers\.[^.]*\.KafkaBrokerTopicMetrics\.(.+)\.MessagesInPerSec\.OneMinuteRate$"


def silent_topics(samples: DataFrame, live: DataFrame, as_of: int, lookback: int) -> DataFrame:
    """Live non-internal topics with no real message-in value in ``[as_of - lookback, as_of]``."""
    # The topic is everything between the host node and the measure, so names
    # holding a dot are matched too.
    topic = F.regexp_extract("path", MESSAGES_IN_PATH, 1)
    msg = samples.filter(F.col("path").startswith("servers.") & F.col("path").rlike(MESSAGES_IN_PATH)
                         & F.col("value").isNotNull() & ~F.isnan("value"))
    stats = msg.groupBy(topic.alias("topic")).agg(
        F.max("epoch").alias("last_value_epoch"),
        F.max(F.col("epoch").between(as_of - lookback, as_of).cast("int")).alias("_recent"))
    topics = live.filter(~F.col("is_internal")).select("topic_id", "topic")
    joined = topics.join(stats, "topic", "left")
    return joined.filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0) \
        .select("topic_id", "topic", "last_value_epoch")


def silent_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    listing, changes = _inputs(spark, folder)
    return silent_topics(read_samples(spark, folder), cat.live_catalog(listing, changes),
                         SPAN_END, 86400)


def samples_after_delete(samples: DataFrame, changes: DataFrame) -> DataFrame:
    """Deleted topics whose samples keep arriving after the delete; names may hold dots."""
    deleted = cat.deleted_topics(changes)
    keyed = samples.filter(F.col("path").startswith("servers.") & F.col("path").rlike(TOPIC_PATH)).select(
        F.regexp_extract("path", TOPIC_PATH, 1).alias("topic"), "epoch")
    late = keyed.join(deleted, "topic").filter(
        F.col("epoch") * F.lit(1000000) > F.unix_micros("deleted_at"))
    return late.groupBy("topic", "deleted_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("epoch").alias("last_epoch"))


def samples_after_delete_job(spark: SparkSession, folder: str) -> DataFrame:
    return samples_after_delete(read_samples(spark, folder), read_table(spark, folder, "topic_changes"))


SAMPLES_AFTER_DELETE_SQL = r"""
WITH c AS (SELECT DISTINCT change_id, topic, upper(trim(op, E' \t\n\r')) AS op, changed_at
           FROM topic_changes),
d AS (
  SELECT topic, max(changed_at) FILTER (WHERE op = 'DELETE') AS deleted_at,
         max(changed_at) FILTER (WHERE op = 'CREATE') AS created
  FROM c GROUP BY topic),
dd AS (SELECT topic, deleted_at FROM d
       WHERE deleted_at IS NOT NULL AND (created IS NULL OR created <= deleted_at))
SELECT dd.topic, dd.deleted_at, count(*) AS n_rows, max(m.epoch) AS last_epoch
FROM metric_samples m
JOIN dd ON regexp_extract(m.path, '^servers\.[^.]*\.KafkaBrokerTopicMetrics\.(.+)\.[^.]*\.[^.]*$', 1) = dd.topic
WHERE m.epoch * 1000000 > epoch_us(dd.deleted_at)
GROUP BY dd.topic, dd.deleted_at
"""


def partition_load(samples: DataFrame, live: DataFrame, as_of: int, lookback: int) -> DataFrame:
    """Per live, non-internal topic: its merged message-in rate and the load per partition.

    ``avg_rate``/``peak_rate`` are the mean and maximum of the topic's non-null
    merged slots over ``[as_of - lookback, as_of]`` (null when it reported none);
    dividing by the partition count shows which topics need more partitions.
    """
    rates = topic_slots(samples, start=as_of - lookback, end=as_of).groupBy("topic").agg(
        F.avg("value").alias("avg_rate"), F.max("value").alias("peak_rate"))
    topics = live.filter(~F.col("is_internal")).select("topic_id", "topic", "partitions")
    joined = topics.join(rates, "topic", "left")
    per = F.when(F.col("partitions") > 0, F.col("partitions").cast("double"))
    return joined.select("topic_id", "topic", "partitions", "avg_rate", "peak_rate",
                         (F.col("avg_rate") / per).alias("avg_rate_per_partition"),
                         (F.col("peak_rate") / per).alias("peak_rate_per_partition"))


def partition_load_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Message-in load per partition of every live topic over the last day of the span."""
    listing, changes = _inputs(spark, folder)
    return partition_load(read_samples(spark, folder), cat.live_catalog(listing, changes),
                          SPAN_END, 86400)


def topics_over_time(history: DataFrame, first: int, last: int, step: int) -> DataFrame:
    """``as_of, topic``: the topics that existed at each ``as_of`` in ``first..last`` (every ``step`` s)."""
    def steps_until(at: str):  # grid points before the time
        return F.ceil((F.unix_micros(at) - F.lit(first * 1_000_000)) / (step * 1_000_000))

    start = F.greatest(steps_until("valid_from"), F.lit(0))
    end = F.least(F.coalesce(steps_until("valid_to"), F.lit((last - first) // step + 1)),
                  F.lit((last - first) // step + 1))
    return history.filter(start < end).select(
        "topic", F.explode(F.sequence(start, end - 1)).alias("_n")).select(
        (F.col("_n") * step + first).alias("as_of"), "topic").distinct()


def listed_topics_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly reports over the topics that existed at each hour: deleted topics drop out."""
    hours = (SPAN_START + 3600, SPAN_END, 3600)
    topics = topics_over_time(cat.catalog_history(*_inputs(spark, folder)), *hours)
    return report_backfill(read_samples(spark, folder), *hours, ReportSpec(as_of=SPAN_END), topics)


# DuckDB statement of the live catalog: events numbered per topic id (listing
# first, then changes by changed_at and change_id); state is read from the last
# create, delete or listing onwards.
_CATALOG_EVENTS_CTE = """
ch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY logged_at) AS r
                 FROM topic_changes) WHERE r = 1),
ev AS (
  SELECT topic_id, topic, 'LIST' AS op, partitions, replication_factor, cleanup_policy,
         retention_ms, is_internal, created_at, listed_at AS at_ts, 0 AS phase,
         CAST(-1 AS BIGINT) AS cid
  FROM broker_topics
  UNION ALL
  SELECT topic_id, topic, upper(trim(op, E' \\t\\n\\r')), partitions, NULL::INTEGER, NULL::VARCHAR,
         retention_ms, false, changed_at, changed_at, 1, change_id
  FROM ch),
seqd AS (SELECT *, row_number() OVER (PARTITION BY topic_id ORDER BY phase, at_ts, cid) AS seq FROM ev)"""

_LIVE_CATALOG_CTE = _CATALOG_EVENTS_CTE + """,
st AS (SELECT topic_id, max(seq) FILTER (WHERE op IN ('LIST', 'CREATE', 'DELETE')) AS s
       FROM seqd GROUP BY topic_id),
cur AS (SELECT seqd.*, st.s FROM seqd JOIN st USING (topic_id) WHERE seq >= s),
live AS (
  SELECT topic_id, max(topic) FILTER (WHERE seq = s) AS topic,
         arg_max_null(partitions, seq) FILTER (WHERE seq = s OR op = 'ALTER_PARTITIONS') AS partitions,
         max(replication_factor) FILTER (WHERE seq = s) AS replication_factor,
         max(cleanup_policy) FILTER (WHERE seq = s) AS cleanup_policy,
         arg_max_null(retention_ms, seq) FILTER (WHERE seq = s OR op = 'ALTER_CONFIG') AS retention_ms,
         bool_or(is_internal) FILTER (WHERE seq = s) AS is_internal,
         max(created_at) FILTER (WHERE seq = s) AS created_at, max(at_ts) AS updated_at
  FROM cur GROUP BY topic_id
  HAVING max(op) FILTER (WHERE seq = s) <> 'DELETE')"""

TOPIC_CATALOG_UPSERT_SQL = "WITH" + _LIVE_CATALOG_CTE + "\nSELECT * FROM live"

CATALOG_DRIFT_SQL = "WITH" + _LIVE_CATALOG_CTE + """,
s AS (
  SELECT split_part(path, '.', 4) AS topic, max(epoch) AS last_epoch FROM metric_samples
  WHERE len(string_split(path, '.')) = 6 AND starts_with(path, 'servers.')
    AND split_part(path, '.', 3) = 'KafkaBrokerTopicMetrics' GROUP BY 1),
c AS (SELECT DISTINCT topic FROM live WHERE NOT is_internal)
SELECT coalesce(s.topic, c.topic) AS topic, s.topic IS NOT NULL AS in_samples,
       c.topic IS NOT NULL AS in_catalog, CASE WHEN c.topic IS NULL THEN s.last_epoch END AS last_epoch
FROM s FULL OUTER JOIN c ON s.topic = c.topic
WHERE (s.topic IS NULL) <> (c.topic IS NULL)
"""

SILENT_TOPICS_SQL = "WITH" + _LIVE_CATALOG_CTE + r""",
v AS (
  SELECT regexp_extract(path,
           '^servers\.[^.]*\.KafkaBrokerTopicMetrics\.(.+)\.MessagesInPerSec\.OneMinuteRate$', 1) AS topic,
         epoch FROM metric_samples
  WHERE regexp_full_match(path, 'servers\.[^.]*\.KafkaBrokerTopicMetrics\..+\.MessagesInPerSec\.OneMinuteRate')
    AND value IS NOT NULL AND NOT isnan(value)),
t AS (SELECT topic, max(epoch) AS last_value_epoch,
             bool_or(epoch BETWEEN 1779062400 - 86400 AND 1779062400) AS recent
      FROM v GROUP BY topic)
SELECT l.topic_id, l.topic, t.last_value_epoch FROM live l LEFT JOIN t ON l.topic = t.topic
WHERE NOT l.is_internal AND NOT coalesce(t.recent, false)
"""


def _partition_load_sql() -> str:
    return "WITH" + _LIVE_CATALOG_CTE + "," + merged_slots_sql(
        ("MessagesInPerSec",), None, SPAN_END - 86400, SPAN_END) + """,
r AS (SELECT topic, avg(value) AS a, max(value) AS p FROM merged GROUP BY topic)
SELECT topic_id, l.topic, partitions, a AS avg_rate, p AS peak_rate,
       CASE WHEN partitions > 0 THEN a / partitions END AS avg_rate_per_partition,
       CASE WHEN partitions > 0 THEN p / partitions END AS peak_rate_per_partition
FROM live l LEFT JOIN r ON l.topic = r.topic WHERE NOT is_internal
"""


PARTITION_LOAD_REPORT_SQL = _partition_load_sql()

# DuckDB statement of the catalog history: incarnations start at each create,
# delete or listing; alters of a live incarnation open a version only when
# their value changes; a delete of a live id closes the open version.
TOPIC_CATALOG_HISTORY_SQL = "WITH" + _CATALOG_EVENTS_CTE + """,
inc AS (
  SELECT *, sum(CASE WHEN op IN ('LIST', 'CREATE', 'DELETE') THEN 1 ELSE 0 END)
              OVER (PARTITION BY topic_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS inc
  FROM seqd),
st AS (
  SELECT *,
         first_value(op) OVER (PARTITION BY topic_id, inc ORDER BY seq) AS first_op,
         first_value(topic) OVER (PARTITION BY topic_id, inc ORDER BY seq) AS inc_topic,
         last_value(CASE WHEN op IN ('LIST', 'CREATE', 'ALTER_PARTITIONS') THEN {'v': partitions} END
                    IGNORE NULLS) OVER (PARTITION BY topic_id, inc ORDER BY seq
                                        ROWS UNBOUNDED PRECEDING) AS p,
         last_value(CASE WHEN op IN ('LIST', 'CREATE', 'ALTER_CONFIG') THEN {'v': retention_ms} END
                    IGNORE NULLS) OVER (PARTITION BY topic_id, inc ORDER BY seq
                                        ROWS UNBOUNDED PRECEDING) AS r
  FROM inc),
lv AS (SELECT *, inc > 0 AND first_op IN ('LIST', 'CREATE') AS live FROM st),
mk AS (
  SELECT *,
         op IN ('LIST', 'CREATE')
           OR (live AND op = 'ALTER_PARTITIONS'
               AND p IS DISTINCT FROM lag(p) OVER (PARTITION BY topic_id, inc ORDER BY seq))
           OR (live AND op = 'ALTER_CONFIG'
               AND r IS DISTINCT FROM lag(r) OVER (PARTITION BY topic_id, inc ORDER BY seq)) AS opens,
         op = 'DELETE' AND coalesce(lag(live) OVER (PARTITION BY topic_id ORDER BY seq), false) AS closes
  FROM lv),
b AS (
  SELECT *, lead(at_ts) OVER (PARTITION BY topic_id ORDER BY seq) AS valid_to
  FROM mk WHERE opens OR closes)
SELECT topic_id, inc_topic AS topic, p.v AS partitions, r.v AS retention_ms, at_ts AS valid_from,
       valid_to
FROM b WHERE opens
"""

LISTED_TOPICS_REPORT_SQL = REPORT_BACKFILL_SQL.replace("WITH", f"WITH versions AS ({TOPIC_CATALOG_HISTORY_SQL}),", 1) \
    .replace("GROUP BY ALL),\nranked", """
  WHERE EXISTS (SELECT 1 FROM versions v WHERE v.topic = m.topic AND epoch_us(v.valid_from) <= g.as_of * 1000000
                AND (v.valid_to IS NULL OR epoch_us(v.valid_to) > g.as_of * 1000000))
  GROUP BY ALL),\nranked""")
