"""Jobs that expose the sample operators one by one over the samples table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerstat.operators import samples as ops
from brokerstat.plans.ingestion import DEFAULT_REGEX, SPAN_END
from brokerstat.session import work_dir
from brokerstat.sources.render import render_requests, topic_batches
from brokerstat.sources.tables import samples as read_samples

GLOB_EXAMPLE = "servers.*.KafkaBrokerTopicMetrics.*.{MessagesInPerSec,BytesInPerSec}.OneMinuteRate"
RENDER_ENDPOINT = "metrics-render.example.internal:8080"


def path_glob_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of topic message-in and byte-in one-minute rates (glob with braces)."""
    return ops.path_glob_filter(read_samples(spark, folder), GLOB_EXAMPLE)


def lookback_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of the last hour of the span, both ends included."""
    return ops.lookback_filter(read_samples(spark, folder), SPAN_END, 3600)


def alias_by_node_job(spark: SparkSession, folder: str) -> DataFrame:
    return ops.alias_by_node(read_samples(spark, folder), 3)


def topic_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    return ops.topic_catalog(read_samples(spark, folder))


def selected_topics(spark: SparkSession, folder: str, regex: str = DEFAULT_REGEX) -> DataFrame:
    return ops.topic_regex_filter(ops.topic_catalog(read_samples(spark, folder)), regex)


def topic_regex_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return selected_topics(spark, folder)


def topic_semi_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """The topic set is written first: its size on disk then decides whether the samples stay in place."""
    path = work_dir(spark, "selected_topics")
    selected_topics(spark, folder).write.parquet(path)
    return ops.topic_semi_join(read_samples(spark, folder), spark.read.parquet(path))


def sum_across_nodes_job(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sum_across_nodes(read_samples(spark, folder), 1)


def topic_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    return topic_batches(selected_topics(spark, folder), 10)


def render_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return render_requests(topic_batches_job(spark, folder), RENDER_ENDPOINT, "-5minutes")


PATH_GLOB_FILTER_SQL = r"""
SELECT path, epoch, value, received_at FROM metric_samples
WHERE regexp_full_match(path,
  'servers\.[^.]*\.KafkaBrokerTopicMetrics\.[^.]*\.(MessagesInPerSec|BytesInPerSec)\.OneMinuteRate')
"""

LOOKBACK_FILTER_SQL = """
SELECT path, epoch, value, received_at FROM metric_samples
WHERE epoch - (epoch % 60) BETWEEN 1779062400 - 3600 AND 1779062400
"""

ALIAS_BY_NODE_SQL = """
SELECT path, epoch, value,
       CASE WHEN len(string_split(path, '.')) > 3 THEN string_split(path, '.')[4] END AS target
FROM metric_samples
"""

TOPIC_CATALOG_SQL = """
SELECT DISTINCT string_split(path, '.')[4] AS topic FROM metric_samples
WHERE len(string_split(path, '.')) = 6 AND string_split(path, '.')[1] = 'servers'
  AND string_split(path, '.')[3] = 'KafkaBrokerTopicMetrics'
"""

TOPIC_REGEX_FILTER_SQL = ("SELECT topic FROM (" + TOPIC_CATALOG_SQL +
                          ") WHERE regexp_matches(topic, '^(?:app_in_.*)')")

TOPIC_SEMI_JOIN_SQL = ("SELECT path, epoch, value, received_at FROM metric_samples "
                       "WHERE len(string_split(path, '.')) = 6 AND string_split(path, '.')[4] IN ("
                       + TOPIC_REGEX_FILTER_SQL + ")")

SUM_ACROSS_NODES_SQL = """
WITH cleaned AS (
  SELECT path, epoch - (epoch % 60) AS slot,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at
  FROM metric_samples WHERE len(string_split(path, '.')) > 1
), latest AS (
  SELECT path, slot, value FROM (
    SELECT *, row_number() OVER (PARTITION BY path, slot
                                 ORDER BY received_at DESC, value IS NULL, value DESC) AS rn
    FROM cleaned) WHERE rn = 1
)
SELECT array_to_string(list_filter(string_split(path, '.'), lambda x, i: i <> 2), '.') AS merged_path,
       slot AS epoch, sum(value) AS value, CAST(count(*) AS INTEGER) AS n_paths,
       CAST(count(value) AS INTEGER) AS n_values
FROM latest GROUP BY 1, 2
"""

TOPIC_BATCHES_SQL = """
WITH t AS (SELECT topic, row_number() OVER (ORDER BY topic) - 1 AS i FROM (""" + \
    TOPIC_REGEX_FILTER_SQL + """))
SELECT CAST(i // 10 AS BIGINT) AS batch_id, string_agg(topic, ',' ORDER BY topic) AS topics,
       CAST(count(*) AS INTEGER) AS n_topics
FROM t GROUP BY 1
"""
