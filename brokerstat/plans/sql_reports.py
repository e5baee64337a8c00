"""Reports that SQL users call like tables.

After ``register_reports(spark)`` and with a view ``metric_samples`` in place:

    SELECT * FROM topic_totals('app_in_.*', 1779062400, 300) ORDER BY message_count DESC LIMIT 20;
    SELECT * FROM topic_rates('orders', 1779058800, 1779062400);
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_MERGED = r"""
  SELECT topic, slot, sum(latest.value) AS value
  FROM (SELECT split_part(path, '.', 4) AS topic, path, epoch - pmod(epoch, 60) AS slot,
               max(struct(unix_micros(received_at), value IS NOT NULL AND NOT isnan(value), nullif(value, double('NaN')) AS value)) AS latest
        FROM metric_samples
        WHERE startswith(path, 'servers.')
          AND path RLIKE r'^servers\.[^.]*\.KafkaBrokerTopicMetrics\.[^.]*\.MessagesInPerSec\.OneMinuteRate$'
          AND {where}
        GROUP BY ALL)
  GROUP BY topic, slot"""

TOPIC_RATES = """
CREATE OR REPLACE TEMPORARY FUNCTION topic_rates(name STRING COMMENT 'topic', first BIGINT COMMENT 'first slot', last BIGINT COMMENT 'last slot')
RETURNS TABLE (epoch BIGINT, rate DOUBLE)
COMMENT 'Messages per second of one topic, merged over brokers, minute by minute'
RETURN SELECT slot, value FROM (""" + _MERGED.format(where="""split_part(path, '.', 4) = topic_rates.name
          AND epoch >= topic_rates.first AND epoch < topic_rates.last + 60""") + ")"

TOPIC_TOTALS = """
CREATE OR REPLACE TEMPORARY FUNCTION topic_totals(regex STRING COMMENT 'matched from the start of a topic', as_of BIGINT, lookback BIGINT)
RETURNS TABLE (at_timestamp STRING, target STRING, message_count DOUBLE)
COMMENT 'The records of the ingestion report: every matching topic with its summed message-in rate over a lookback'
RETURN SELECT string(max(slot)), topic, coalesce(sum(value), 0D) FROM (""" + _MERGED.format(
    where="""split_part(path, '.', 4) RLIKE concat('^(?:', topic_totals.regex, ')')
          AND epoch - pmod(epoch, 60) BETWEEN topic_totals.as_of - topic_totals.lookback AND topic_totals.as_of""") + """)
GROUP BY topic"""


def register_reports(spark: SparkSession) -> None:
    """Make the table functions known to this session."""
    for statement in (TOPIC_RATES, TOPIC_TOTALS):
        spark.sql(statement)
