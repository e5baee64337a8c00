"""Ingestion-rate reports: which topics take the most messages, and the total.

The report answers one question for an operator of a Kafka estate: over a
lookback ending at ``as_of``, which topics matching a regex had the highest
message-in rate (summed or averaged over the lookback, merged over brokers),
and what is the total over all matching topics?

Plan shape (``ingestion_report(...).explain()``): a Parquet scan with the path
prefix and epoch range pushed down, one hash exchange on ``(series, slot)``
carrying the latest-delivery dedup and the host merge, a partial/final
aggregate per series, and a ``TakeOrderedAndProject`` for the top k beside a
global sum for the total (the series exchange is reused by both).
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.operators.report import assemble_report
from brokerstat.operators.samples import merged_slots, topic_measure_pattern
from brokerstat.operators.series import check_aggregation
from brokerstat.sources.tables import samples as read_samples

DEFAULT_REGEX = "app_in_.*"
DEFAULT_PATTERN = topic_measure_pattern("MessagesInPerSec", "OneMinuteRate")
# End of the sample span the shipped jobs report on (2026-05-18 00:00 UTC).
SPAN_END = 1779062400
SPAN_START = 1777852800


# DuckDB statement of the sum-mode report job, used to test it.
INGESTION_REPORT_SQL = """
WITH picked AS (
  SELECT path, epoch - (epoch % 60) AS slot,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at
  FROM metric_samples
  WHERE regexp_full_match(path,
          'servers\\.[^.]*\\.KafkaBrokerTopicMetrics\\.[^.]*\\.MessagesInPerSec\\.OneMinuteRate')
), windowed AS (
  SELECT * FROM picked
  WHERE slot BETWEEN 1779062400 - 300 AND 1779062400
    AND regexp_matches(split_part(path, '.', 4), '^(?:app_in_.*)')
), latest AS (
  SELECT path, slot, value FROM (
    SELECT *, row_number() OVER (PARTITION BY path, slot
                                 ORDER BY received_at DESC, value IS NULL, value DESC) AS rn
    FROM windowed) WHERE rn = 1
), merged AS (
  SELECT split_part(path, '.', 4) AS topic, slot, sum(value) AS value
  FROM latest GROUP BY 1, 2
), records AS (
  SELECT topic, CAST(max(slot) AS VARCHAR) AS ts, coalesce(sum(value), 0) AS v
  FROM merged GROUP BY topic
)
SELECT '1779062400' AS at_timestamp, 'app_in_.*' AS target,
       coalesce(sum(v), 0) AS message_count FROM records
UNION ALL
(SELECT ts, topic, v FROM records ORDER BY v DESC, topic LIMIT 20)
"""

# The same in average mode: per-topic mean of non-null slot sums.
INGESTION_REPORT_AVG_SQL = INGESTION_REPORT_SQL.replace(
    "coalesce(sum(value), 0) AS v\n  FROM merged GROUP BY topic",
    "avg(value) AS v\n  FROM merged GROUP BY topic HAVING count(value) > 0")

BYTES_INGESTION_REPORT_SQL = INGESTION_REPORT_SQL.replace("MessagesInPerSec", "BytesInPerSec")


@dataclass(frozen=True)
class ReportSpec:
    """Parameters of one ingestion report.

    ``pattern`` selects sample paths (a glob matched in full); ``topic_node``
    is the node the ``regex`` filters; ``merge_node`` is removed to merge
    hosts; ``name_node`` (counted after the removal) names each series.
    """

    regex: str | None = DEFAULT_REGEX
    pattern: str = DEFAULT_PATTERN
    as_of: int | None = None
    lookback: int = 300
    agg: str = "sum"
    k: int = 20
    topic_node: int = 3
    merge_node: int = 1
    name_node: int = 2

    def __post_init__(self):
        object.__setattr__(self, "agg", check_aggregation(self.agg))
        if self.k is None or self.k <= 0:
            raise ValueError("k must be positive")
        if self.lookback is None or self.lookback < 0:
            raise ValueError("lookback must be non-negative")

    @property
    def end(self) -> int:
        return int(self.as_of) if self.as_of is not None else int(round(time.time()))

    @property
    def label(self) -> str:
        return ".*" if self.regex is None else self.regex


def records_from_samples(samples: DataFrame, spec: ReportSpec) -> DataFrame:
    """One record per merged series: ``series, target, at_timestamp, value``.

    Sum mode: the sum of the non-null slot sums (0.0 if none).  Avg mode: their
    mean; a series without any non-null slot gives no record.  The timestamp is
    the greatest slot, null slots included.
    """
    end = spec.end
    merged = merged_slots(samples, spec.pattern, spec.regex, end - spec.lookback, end,
                          spec.topic_node, spec.merge_node, spec.name_node)
    value = F.coalesce(F.sum("value"), F.lit(0.0)) if spec.agg == "sum" else F.avg("value")
    records = merged.groupBy("series", "target").agg(
        F.max("epoch").cast("string").alias("at_timestamp"), value.alias("value"))
    if spec.agg == "avg":
        records = records.filter(F.col("value").isNotNull())
    return records


def ingestion_report(samples: DataFrame, spec: ReportSpec) -> DataFrame:
    """The report ``(at_timestamp, target, message_count)``, total row first."""
    records = records_from_samples(samples, spec)
    return assemble_report(records, spec.label, spec.end, spec.k)


def ingestion_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sum-mode report over the last five minutes of the span, top 20 app_in_ topics."""
    return ingestion_report(read_samples(spark, folder), ReportSpec(as_of=SPAN_END))


def bytes_ingestion_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sum-mode report over byte-in rates; ``message_count`` then holds bytes per second."""
    pattern = "servers.*.KafkaBrokerTopicMetrics.*.BytesInPerSec.OneMinuteRate"
    return ingestion_report(read_samples(spark, folder), ReportSpec(as_of=SPAN_END, pattern=pattern))


def ingestion_report_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    """Average-mode report: total of per-topic mean rates and the 20 highest means."""
    return ingestion_report(read_samples(spark, folder), ReportSpec(as_of=SPAN_END, agg="avg"))
